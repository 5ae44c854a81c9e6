"""Tests for the corpus pipeline on a synthetic corpus with one injected case per stage."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farelake import session
from tests.llm.corpora import (
    collect_and_check_columns,
    documents,
    generate_text,
    with_clashes,
)

STAGES = dict(corpus_pipeline.STAGES)
RESULT_COLUMNS = (
    "score",
    "kept",
    "kept_text",
    "contaminated",
    "component_id",
    "n_words",
)

_RNG = random.Random(18)
CLEAN_DOCS = {
    doc_id: f"{generate_text(_RNG, 30)}\n{generate_text(_RNG, 150)}"
    for doc_id in range(60)
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(_RNG, 60).upper().replace(" ", "!! ")
    for doc_id in range(100, 120)
}
ITEM = generate_text(_RNG, 30)
OWN_LINE = generate_text(_RNG, 80)
INJECTED_DOCS = {
    200: f"{CLEAN_DOCS[1].splitlines()[0]}\n{OWN_LINE}",
    201: CLEAN_DOCS[2].replace("\n", " ka "),
    202: f"{generate_text(_RNG, 100)} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        if doc_id % 4
    ]
    tables = {
        "documents": documents(spark, CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_packs_only_clean_documents_and_deletes_intermediates(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    packed_df = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed_df.collect()} == {*CLEAN_DOCS, 200}
    assert len(list(tmp_path.iterdir())) == 1


def test_reads_tables_from_hadoop_filesystem(spark, folder, set_conf):
    set_conf("fs.viewfs.mounttable.corpus.link./tables", f"file://{folder}")
    packed_df = corpus_pipeline.run(spark, "viewfs://corpus/tables")
    assert {row.doc_id for row in packed_df.collect()} == {*CLEAN_DOCS, 200}


@pytest.mark.parametrize(
    ("stage", "dropped", "changed"),
    [
        ("quality_classifier", LOW_QUALITY_DOCS, {}),
        ("line_dedup", [], {200: OWN_LINE}),
        ("minhash_near_dedup", [201], {}),
        ("benchmark_decontamination", [202], {}),
    ],
)
def test_stage_cleans_target_documents_and_preserves_edge_cases_and_columns(
    spark, folder, stage, dropped, changed
):
    rng = random.Random(19)
    rows = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        (5, CLEAN_DOCS[5]),
        (None, generate_text(rng, 99)),
    ]
    rows += [(300, generate_text(rng, 100_000)), (301, None), (302, "")]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df = with_clashes(docs_df, *RESULT_COLUMNS)
    result_df = STAGES[stage](spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes

    actual = collect_and_check_columns(result_df)
    assert all(row[name] == "mine" for row in actual for name in RESULT_COLUMNS)
    assert all(
        row.n_chars == (row.text and len(row.text)) for row in actual if row.text != ""
    )
    assert Counter(row[:2] for row in actual if row.text) == Counter(
        (doc_id, changed.get(doc_id, text))
        for doc_id, text in rows
        if text and doc_id not in dropped
    )
    assert sum(not row.text for row in actual) in (
        (0, 2) if dropped is LOW_QUALITY_DOCS else (2,)
    )


@pytest.mark.parametrize("stage", STAGES)
def test_empty_input(spark, folder, stage):
    assert STAGES[stage](spark, documents(spark, {}), folder).select("doc_id").isEmpty()
