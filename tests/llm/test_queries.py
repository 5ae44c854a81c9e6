"""Tests for the predefined corpus queries on generated tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from farelake.llm import queries, queries_sql
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm import brute_force


def table(data_dir, name):
    return to_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {doc_id: text for doc_id, text, *_ in table(sample_dir, "documents")}


@pytest.mark.parametrize(
    "name",
    [
        "line_dedup",
        "benchmark_contamination",
        "embedding_duplicates",
        "minhash_duplicates",
    ],
)
def test_query_matches_duckdb_reference(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for view in ("documents", "benchmark", "embeddings"):
            conn.execute(f"CREATE VIEW {view} AS FROM '{sample_dir}/{view}.parquet'")
        expected = conn.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, to_tuples(expected))


@pytest.mark.parametrize(
    ("query", "scan", "kinds"),
    [
        (
            queries.personal_data_spans,
            brute_force.personal_data,
            ["email", "ip", "card", "phone"],
        ),
        (queries.secret_spans, brute_force.secrets, ["assign", "access", "hex"]),
    ],
)
def test_spans_are_counted_and_listed_in_order(
    spark, sample_dir, texts, query, scan, kinds
):
    def build_expected_row(doc_id, spans):
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in kinds)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    assert_rows_equal(
        query(spark, sample_dir),
        (build_expected_row(n, scan(text)) for n, text in texts.items()),
    )


def test_removed_passages_are_counted_in_bytes(spark, sample_dir, texts):
    assert_rows_equal(
        queries.repeated_passages(spark, sample_dir).drop("kept_sha256"),
        (
            (
                doc_id,
                len(texts[doc_id].encode()),
                sum(b - a for a, b in spans),
                len(spans),
            )
            for doc_id, spans in brute_force.find_duplicate_spans(texts, 100).items()
        ),
    )


def test_every_document_is_packed(spark, sample_dir, texts):
    pieces = queries.packed_pieces(spark, sample_dir).toPandas()
    assert sorted(pieces.doc_id[pieces.piece == 0]) == sorted(texts)
    assert pieces.length.sum() > 0.98 * 1024 * pieces.sequence_id.nunique()


@pytest.mark.parametrize(
    ("query", "place"), [(queries.quality_scores, 1), (queries.toxicity_scores, 2)]
)
def test_scores_predict_held_out_labels(spark, larger_dir, query, place):
    labels = {row[0]: row[place] for row in table(larger_dir, "labels")}
    rows = query(spark, larger_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.98
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path, query):
    flip_held_out = "if(crc32(string(doc_id)) % 4 = 2, 1 - {0}, {0}) AS {0}".format
    labels_df = queries.read_table(spark, sample_dir, "labels")
    labels_df = labels_df.selectExpr(
        "doc_id", flip_held_out("quality"), flip_held_out("toxic")
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = queries.read_table(spark, sample_dir, "documents").repartition(3)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    data_dirs = sample_dir, str(tmp_path)
    scores = [
        query(spark, data_dir).orderBy("doc_id").toPandas().score
        for data_dir in data_dirs
    ]
    np.testing.assert_allclose(*scores, atol=1e-6)
