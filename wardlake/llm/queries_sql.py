"""Brute-force reference implementations of the corpus queries that can be expressed in DuckDB SQL."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Connected components: given symmetric edges links(a, b), find the minimum id reachable from each linked id.
_ROOTS_CTE = """
reach(a, b) AS (FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
roots AS (SELECT a, min(b) AS root FROM reach GROUP BY a)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_WORD}) AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, list(word) OVER five AS shingle FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 75 * (x.n + y.n - count(*))
), {_ROOTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(root, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) LEFT JOIN roots ON doc_id = a
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE CASE WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) >= 0.93 END
), {_ROOTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.a = vec_id AND b <> vec_id) AS n_links,
    coalesce(root, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN roots ON vec_id = a
"""

QUALITY_VERDICTS = f"""
WITH split AS (
    SELECT doc_id, nullif(lower(source), '') AS host, coalesce(text, '') AS whole,
        regexp_extract_all(whole, {_WORD}) AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
), placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
    SELECT doc_id, place, list(word) OVER five AS run FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(place, place + 5))))) AS n_covered
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1) GROUP BY doc_id
), measured AS (
    SELECT doc_id, host, len(words) AS n_words, length(array_to_string(words || [''], '')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * len(lines) AS failed
    FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS n, count_if(failed) / n AS rate, sum(count_if(failed)) OVER () / sum(n) OVER () AS mean
    FROM measured WHERE host IS NOT NULL GROUP BY host
), shrunk AS (
    SELECT host, mean, count(*) OVER () - 1 AS freedom,
        (sum(n * (rate - mean) ^ 2) OVER () / nullif(mean * (1 - mean), 0) - freedom)
            / nullif(sum(n) OVER () - sum(n * n) OVER () / sum(n) OVER () - freedom, 0) AS estimate,
        least(greatest(estimate, 0), 1) AS dispersion,
        mean + n * dispersion / (n * dispersion + 1 - dispersion) * (rate - mean) AS host_failure_rate
    FROM hosts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT coalesce(host_failure_rate > greatest(0.5, mean), false) AS kept, host, host_failure_rate
FROM measured LEFT JOIN shrunk USING (host)
"""
