"""SentencePiece vocabulary and segmentation lattice for a batch of texts."""

from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from wardlake.llm import arrays
from wardlake.llm.words import split_fragments

_BYTE_PENALTY = 10.0


class _Trie(NamedTuple):
    children: np.ndarray
    pieces: np.ndarray
    bounds: np.ndarray
    is_inner_pair: np.ndarray


class PieceModel:
    """Vocabulary of a SentencePiece model with byte fallback and no normalisation other than a leading space.

    Unigram model scores are log probabilities. BPE models only rank their pieces, so probabilities are assigned using
    Zipf's law. Byte fallback is used only for characters that are not in the vocabulary.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        ids = list(range(model.vocab_size()))
        self._is_byte = np.array(model.is_byte(ids))
        self._is_text = ~(
            self._is_byte
            | model.is_control(ids)
            | model.is_unknown(ids)
            | model.is_unused(ids)
        )
        sample_text = " Ａ  ﬁ\n"
        if (
            self._is_byte.sum() != 256
            or model.decode(model.encode(sample_text)) != sample_text
        ):
            raise ValueError(
                f"{path} does not keep every text: it needs byte fallback and no normalisation"
            )
        self.adds_space = model.encode("a", out_type=str)[0].startswith("▁")
        self.spellings = [
            (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace("▁", " ").encode() if is_text else b""
            )
            for piece, is_byte, is_text in zip(
                model.id_to_piece(ids), self._is_byte, self._is_text, strict=True
            )
        ]

        scores = np.array(model.get_score(ids))[self._is_text]
        if np.array_equal(scores, np.rint(scores)):
            ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
            scores = -np.log(ranks * np.sum(1 / ranks))
        self.log_probs = np.full(len(ids), scores.min() - _BYTE_PENALTY)
        self.log_probs[self._is_text] = scores
        self.lengths = np.array([len(piece) for piece in self.spellings])

    @cached_property
    def spelled(self) -> pa.BinaryArray:
        return pa.array(self.spellings, pa.binary())

    @cached_property
    def trie(self) -> _Trie:
        """Byte-level trie in which each node lists the pieces that match a prefix of the node's bytes."""
        text_ids = {
            self.spellings[piece_id]: piece_id
            for piece_id in np.flatnonzero(self._is_text).tolist()
        }
        byte_ids = {
            self.spellings[piece_id]: piece_id
            for piece_id in np.flatnonzero(self._is_byte).tolist()
        }
        prefixes = sorted(
            {
                piece[:stop]
                for piece in (*text_ids, *byte_ids)
                for stop in range(len(piece) + 1)
            }
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        children = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        is_inner_pair = np.zeros(1 << 16, bool)
        node_matches = [[]]
        for node, prefix in enumerate(prefixes[1:], start=1):
            children[parent := nodes[prefix[:-1]], prefix[-1]] = node
            matches = node_matches[parent] if parent else [byte_ids[prefix]]
            if prefix in text_ids:
                matches = [
                    text_ids[prefix],
                    *(matches if len(prefix.decode()) > 1 else []),
                ]
            node_matches.append(matches)
            if parent:
                is_inner_pair[int.from_bytes(prefix[-2:])] = True
        pieces = np.array(
            [piece_id for ids in node_matches for piece_id in ids], np.int32
        )
        return _Trie(
            children.ravel(),
            pieces,
            arrays.lengths_to_offsets([len(ids) for ids in node_matches]),
            is_inner_pair,
        )


class Lattice:
    """All segmentations of a batch of texts, each weighted by the product of its piece probabilities ** ``alpha``.

    Texts are split into fragments wherever no piece spans two adjacent bytes. Identical fragments share their nodes,
    one per byte. Each edge has a ``piece`` and the ``log_prob`` of taking it from its source node, marginalized over
    all continuations. A path is an array of edges.
    """

    def __init__(self, model: PieceModel, texts: pa.StringArray, alpha: float):
        data, offsets = arrays.from_binary(texts)
        if model.adds_space:
            nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][nonempty], ord(" "))
            offsets = offsets + arrays.lengths_to_offsets(nonempty)
        bigrams = data[:-1].astype(np.uint16) << 8 | data[1:]
        self._fragments, self._fragment_edges = split_fragments(
            data, offsets, ~model.trie.is_inner_pair.take(bigrams)
        )
        self._text_bounds = offsets

        fragment_bytes, self._node_bounds = arrays.from_binary(self._fragments.distinct)
        remaining = np.repeat(
            self._node_bounds[1:], np.diff(self._node_bounds)
        ) - np.arange(len(fragment_bytes))
        trie_nodes = _walk_trie(model.trie, fragment_bytes, remaining)
        out_degrees = np.diff(model.trie.bounds)[trie_nodes]
        self._edge_bounds = arrays.lengths_to_offsets(out_degrees)
        self.piece = model.trie.pieces[
            arrays.concat_ranges(model.trie.bounds[trie_nodes], out_degrees)
        ]
        self._source = arrays.offsets_to_row_indices(self._edge_bounds)
        self._length = model.lengths.take(self.piece)
        self._target = np.where(
            self._length < remaining[self._source], self._source + self._length, -1
        )
        self.log_prob = self._edge_log_probs(
            (alpha * model.log_probs).take(self.piece), out_degrees
        )
        self._chance = np.exp(self.log_prob)
        self._chance[self._edge_bounds[1:] - 1] = np.inf

    def alternatives(self, edge: int) -> list[int]:
        """Return the other edges with the same source node."""
        node = self._source[edge]
        return [
            other
            for other in range(self._edge_bounds[node], self._edge_bounds[node + 1])
            if other != edge
        ]

    def complete(
        self, prefixes: dict[int, np.ndarray], seeds: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Extend each given path prefix to the end of its text by sampling edges, vectorized across fragments.

        Each random draw depends only on the text's seed and the position within it, not on the rest of the batch.
        """
        edge_at_position = np.full(self._text_bounds[-1], -1, np.int32)
        resume_positions = self._text_bounds[1:].copy()
        for row, prefix in prefixes.items():
            positions = self._text_bounds[row] + arrays.lengths_to_offsets(
                self._length[prefix]
            )
            edge_at_position[positions[:-1]], resume_positions[row] = (
                prefix,
                positions[-1],
            )

        row_indices = arrays.offsets_to_row_indices(self._fragments.bounds)
        positions = np.maximum(self._fragment_edges[:-1], resume_positions[row_indices])
        nodes = (
            self._node_bounds[self._fragments.codes]
            + positions
            - self._fragment_edges[:-1]
        )
        rng_streams = (
            seeds - self._text_bounds[:-1].view(np.uint64) * arrays.ODD_MULTIPLIER
        )[row_indices]
        active = np.flatnonzero(positions < self._fragment_edges[1:])
        while len(active):
            positions = positions[active]
            nodes = nodes[active]
            rng_streams = rng_streams[active]
            draws = arrays.mix64(
                rng_streams + positions.view(np.uint64) * arrays.ODD_MULTIPLIER
            ) >> np.uint64(11)
            edges = self._choose(nodes, draws.view(np.int64) * 2.0**-53)
            edge_at_position[positions] = edges
            positions = positions + self._length[edges]
            nodes = self._target[edges]
            active = np.flatnonzero(nodes >= 0)

        piece_starts = np.flatnonzero(edge_at_position >= 0)
        edges, offsets = edge_at_position[piece_starts].astype(
            np.intp
        ), np.searchsorted(piece_starts, self._text_bounds)
        return {row: edges[offsets[row] : offsets[row + 1]] for row in prefixes}

    def _choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        edges = self._edge_bounds[nodes]
        draws -= self._chance[edges]
        active = np.flatnonzero(draws >= 0)
        while len(active):
            edges[active] = next_edges = edges[active] + 1
            draws[active] = remainder = draws[active] - self._chance[next_edges]
            active = active[remainder >= 0]
        return edges

    def _edge_log_probs(
        self, log_weights: np.ndarray, out_degrees: np.ndarray
    ) -> np.ndarray:
        """Compute edge log probabilities with the backward algorithm. ``log_beta[-1]`` represents a fragment's end."""
        log_beta = np.zeros(len(out_degrees) + 1)
        starts = self._node_bounds[:-1]
        nodes = self._node_bounds[1:] - 1
        while len(nodes):
            edges = arrays.concat_ranges(self._edge_bounds[nodes], out_degrees[nodes])
            edge_scores = log_weights[edges] + log_beta[self._target[edges]]
            log_beta[nodes] = np.logaddexp.reduceat(
                edge_scores, arrays.lengths_to_offsets(out_degrees[nodes])[:-1]
            )
            starts, nodes = starts[nodes > starts], nodes[nodes > starts] - 1
        return log_weights + log_beta[self._target] - log_beta[self._source]


def _walk_trie(trie: _Trie, data: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Return the deepest trie node reachable from each byte position without crossing a fragment boundary."""
    nodes = trie.children[data].astype(np.int64)
    active, depth = np.flatnonzero(remaining > 1), 1
    while len(active):
        children = trie.children[nodes[active] * 256 + data[active + depth]]
        matched = np.flatnonzero(children)
        active, depth = active[matched], depth + 1
        nodes[active] = children[matched]
        active = active[remaining[active] > depth]
    return nodes
