"""DuckDB reference implementations of the SQL-expressible queries in :mod:`farelake.llm.queries`.

These use brute-force pairwise comparison and are intended for small tables.
"""

import string

_LOWER_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _word_ngrams_sql(table: str, key: str, pattern: str, size: int) -> str:
    """Build a subquery of ``size``-word n-grams; a shorter non-empty text yields one n-gram."""
    return f"""(
        SELECT {key}, words[place:place + {size - 1}] AS run
        FROM (
            SELECT *, unnest(range(1, greatest(len(words) - {size - 2}, 2))) AS place
            FROM (SELECT {key}, regexp_extract_all({_LOWER_TEXT}, '{pattern}') words FROM {table})
            WHERE len(words) > 0
        )
    )"""


def _connected_components_sql(table: str, key: str) -> str:
    """Build CTEs that recursively find connected components over the symmetric ``links`` edges."""
    return f"""
    reached(node, other) AS (
        SELECT {key}, {key} FROM {table}
        UNION SELECT links.node, reached.other FROM links JOIN reached ON links.other = reached.node
        WHERE reached.other < links.node
    ), components AS (SELECT node AS {key}, min(other) AS component_id FROM reached GROUP BY node)
    """


LINE_DEDUP = rf"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place,
        regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines,
            string_split({_LOWER_TEXT}, chr(10)) AS lowered
        FROM documents
    )
), judged AS (
    SELECT *, len(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM lines
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) kept_sha256
FROM judged GROUP BY doc_id
"""

_INDEX_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BENCHMARK_CONTAMINATION = f"""
WITH windows AS {_word_ngrams_sql("benchmark", "item_id", _INDEX_WORD, 13)},
texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '{_INDEX_WORD}') words FROM documents),
runs AS (
    SELECT doc_id, place, words[place:place + size - 1] AS run
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM texts),
        (SELECT DISTINCT len(run) AS size FROM windows)
), hits AS (
    SELECT doc_id, item_id::TEXT AS item, unnest(range(place, place + len(run))) AS word
    FROM runs JOIN windows USING (run)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id AS node, b.vec_id AS other FROM usable a JOIN usable b
        ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), {_connected_components_sql("embeddings", "vec_id")}
SELECT vec_id, (SELECT count(*) FROM links WHERE node = vec_id) AS n_links, component_id,
    vec_id = component_id AS kept
FROM components
"""

MINHASH_DUPLICATES = f"""
WITH RECURSIVE shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT * FROM {_word_ngrams_sql("documents", "doc_id", r"[^\x20\x09-\x0D]+", 3)})
), links AS (
    SELECT a.doc_id AS node, b.doc_id AS other FROM shingles a JOIN shingles b USING (run)
    GROUP BY node, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), {_connected_components_sql("documents", "doc_id")}
SELECT doc_id, count(run) AS n_shingles, component_id, doc_id = component_id AS kept
FROM components LEFT JOIN shingles USING (doc_id) GROUP BY doc_id, component_id
"""
