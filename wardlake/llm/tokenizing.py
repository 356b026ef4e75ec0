"""Batch tokenization using a public vocabulary file."""

import base64
import json
import os
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
import xxhash

from wardlake.llm import arrays
from wardlake.llm.words import split_fragments

# Pre-tokenization patterns for byte-level and word-end BPE vocabularies.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Precomposed letters whose category and lowercase mapping are the same in every Unicode version.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"

_CACHE_SLOTS = 1 << 22
_CACHE_IDS = 1 << 24
_FRAGMENTS_PER_CALL = 1024

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts, with per-text offsets and sentence-end offsets into those ids."""

    ids: np.ndarray
    bounds: np.ndarray
    sentence_ends: np.ndarray


class Encoder:
    """Encoder that exactly matches a ``tokenizers`` JSON file or ``tiktoken`` rank file, adding no special tokens.

    If the tokenizer is known to encode words independently, texts are split into words, and each word is encoded
    once and stored in a fixed-size cache. Otherwise, texts are encoded whole. The file is read at construction time.
    Broadcast the encoder so that each Python worker reuses one cache across its tasks.
    """

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self._is_ranks = path.endswith(".tiktoken")
        if self._is_ranks:
            self.n_ids = len(self._content.splitlines())
            self._by_word = True
        else:
            self.n_ids = tokenizers.Tokenizer.from_buffer(
                self._content
            ).get_vocab_size()
            config = json.loads(self._content)
            self._by_word = _treats_words_independently(config)
            self._is_word_end = (
                self._by_word
                and len(config["pre_tokenizer"].get("pretokenizers", [])) > 1
            )
        # The dtype must also fit the first id past the vocabulary, since rank files do not define an end token.
        self.dtype = np.dtype("<u2" if self.n_ids < 1 << 16 else "<u4")

    def encode(self, texts: pa.StringArray, end_id: int) -> Tokens:
        """Tokenize the texts, appending ``end_id`` to each."""
        data, text_offsets = arrays.from_binary(texts)
        fragments, byte_offsets = split_fragments(
            data,
            text_offsets,
            _word_end_mask(data) if self._by_word else np.zeros(0, bool),
        )
        cached_ids, starts, lengths = self._cache.look_up(
            fragments.distinct.to_numpy(zero_copy_only=False)
        )
        lengths = lengths[fragments.codes]
        ids = cached_ids[arrays.concat_ranges(starts[fragments.codes], lengths)]
        token_offsets = arrays.lengths_to_offsets(lengths)

        sentence_breaks = 1 + np.flatnonzero(_is_sentence_end(data, byte_offsets[1:-1]))
        text_indices = (
            np.searchsorted(fragments.bounds, sentence_breaks, side="right") - 1
        )
        is_within_text = (
            token_offsets[sentence_breaks]
            < token_offsets[fragments.bounds[text_indices + 1]]
        )
        return Tokens(
            np.insert(ids, token_offsets[fragments.bounds[1:]], end_id),
            token_offsets[fragments.bounds] + np.arange(len(text_offsets)),
            (token_offsets[sentence_breaks] + text_indices)[is_within_text],
        )

    @cached_property
    def _cache(self) -> "_Cache":
        if self._is_ranks:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, self._content.splitlines())
            }
            encoding = tiktoken.Encoding(
                "ranks",
                pat_str=BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            return _Cache(
                lambda texts: map(encoding.encode_ordinary, texts), self.dtype
            )
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._is_word_end and not any(
            token.normalized for token in tokenizer.get_added_tokens_decoder().values()
        ):
            return _Cache(_word_end_encoder(tokenizer), self.dtype)
        return _Cache(
            lambda texts: (
                encoded.ids
                for encoded in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ),
            self.dtype,
        )


class _Cache:
    """Token id cache for recent fragments. Half of a 128-bit hash selects the slot; the other half verifies a hit."""

    def __init__(
        self, encode: Callable[[list[str]], Iterable[list[int]]], dtype: np.dtype
    ):
        self._encode = encode
        self._checks = np.zeros(_CACHE_SLOTS, np.uint64)
        self._places = np.zeros((_CACHE_SLOTS, 2), np.int32)
        self._store = np.zeros(_CACHE_IDS, dtype)
        self._used = 0

    def look_up(
        self, fragments: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token id buffer and each fragment's start offset and length in it, encoding any cache misses."""
        if self._used > _CACHE_IDS:
            self._checks[:], self._used = 0, 0
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, fragments)), np.uint64
        )
        slots = (hashes[::2] % _CACHE_SLOTS).view(np.int64)
        fingerprints = hashes[1::2]
        spans = self._places.take(slots, axis=0)
        misses = np.flatnonzero(self._checks[slots] != fingerprints)
        for batch in map(list, batched(misses.tolist(), _FRAGMENTS_PER_CALL)):
            spans[batch] = self._add(
                [fragments[index].decode(errors="replace") for index in batch]
            )
        self._checks[slots[misses]], self._places[slots[misses]] = (
            fingerprints[misses],
            spans[misses],
        )
        return self._store, spans[:, 0], spans[:, 1]

    def _add(self, texts: list[str]) -> np.ndarray:
        encoded = list(self._encode(texts))
        offsets = self._used + arrays.lengths_to_offsets([len(ids) for ids in encoded])
        if offsets[-1] > len(self._store):
            self._store = np.pad(
                self._store, (0, offsets[-1] * 9 // 8 - len(self._store))
            )
        self._store[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), self._store.dtype
        )
        self._used = offsets[-1]
        return np.column_stack([offsets[:-1], np.diff(offsets)])


def _word_end_encoder(
    tokenizer: tokenizers.Tokenizer,
) -> Callable[[list[str]], Iterable[list[int]]]:
    """Build an encoder that calls the model directly for plain fragments and falls back to the full pipeline.

    For a single word, normalization and pre-tokenization take several times as long as the BPE merges.
    """
    is_plain = re.compile(f"[\n -~{_PLAIN_LETTERS}]*").fullmatch
    added_token_patterns = (
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    has_added_token = re.compile("|".join(added_token_patterns) or "(?!)").search
    split_words = re.compile(
        WORD_END_SPLIT.replace(r"\p{L}", _PLAIN_LETTERS).replace(r"\p{N}", "0-9")
    ).findall
    do_lower_case = (
        tokenizer.normalizer is not None
        and tokenizer.normalizer.normalize_str("A") == "a"
    )
    to_byte_level = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    ).pre_tokenize_str
    tokenize = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        if not is_plain(text) or has_added_token(text):
            return tokenizer.encode(text, add_special_tokens=False).ids
        words = split_words(text.lower() if do_lower_case else text)
        return [
            token.id
            for word in words
            for token in tokenize(word if word.isascii() else to_byte_level(word)[0][0])
        ]

    return lambda texts: map(encode, texts)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that always end a token under both split patterns, regardless of context."""
    byte, next_byte = data[:-1], data[1:]
    is_word_end = ((next_byte == ord(" ")) | (next_byte == ord("\n"))) & (
        byte > ord(" ")
    )
    non_ascii = np.flatnonzero(is_word_end & (byte >= 0x80))
    is_word_end[non_ascii] = ~np.isin(
        data[non_ascii - 1].astype(np.int32) << 8 | data[non_ascii],
        _UNICODE_SPACE_SUFFIXES,
    )
    is_letter = (byte | 0x20) - np.uint8(ord("a")) < 26
    return is_word_end | is_letter & ((next_byte == ord(".")) | (next_byte == ord(",")))


def _is_sentence_end(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag offsets at a newline, or at a space after ``.``, ``!`` or ``?`` and an optional closing quote or ``)``."""
    prev_byte = data[offsets - 1]
    next_byte = data[offsets]
    closing_indices = np.flatnonzero(
        (prev_byte == ord('"')) | (prev_byte == ord("'")) | (prev_byte == ord(")"))
    )
    prev_byte[closing_indices] = data[offsets[closing_indices] - 2]
    is_terminator = (
        (prev_byte == ord(".")) | (prev_byte == ord("!")) | (prev_byte == ord("?"))
    )
    return (next_byte == ord("\n")) | is_terminator & (next_byte == ord(" "))


def _treats_words_independently(config: dict) -> bool:
    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    collapse_spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    split_words = {
        "type": "Split",
        "pattern": {"Regex": WORD_END_SPLIT},
        "behavior": "Removed",
        "invert": True,
    }
    normalizers = get_steps(config.get("normalizer"), "normalizers")
    *splitters, last_step = get_steps(config.get("pre_tokenizer"), "pretokenizers") or [
        {}
    ]
    return (
        all(
            step["type"] in ("NFC", "Lowercase") or step == collapse_spaces
            for step in normalizers
        )
        and (last_step.get("type"), last_step.get("add_prefix_space"))
        == ("ByteLevel", False)
        and splitters == ([] if last_step.get("use_regex", True) else [split_words])
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in config.get("added_tokens", [])
        )
    )
