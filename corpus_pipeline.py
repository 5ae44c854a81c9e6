"""Pipeline that turns raw documents into packed training sequences.

``sf_dir`` is a directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``.
Each stage processes the full output of the previous stage, and all but the last preserve their
input columns. Null text is treated as empty, duplicate rows are handled identically, and empty
input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.decontamination import benchmark_overlap
from farelake.llm.frames import restore_columns, nest_passthrough_columns
from farelake.llm.line_dedup import drop_repeated_lines
from farelake.llm.minhash_dedup import near_duplicates
from farelake.llm.packing import pack_documents
from farelake.llm.quality import train_quality_model
from farelake.llm.queries import MIN_QUALITY, read_table
from farelake.llm.scratch import scratch_space, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled ones.

    The classifier needs examples of both labels; otherwise all documents are kept.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    if not model.knows_both_labels:
        return docs
    return restore_columns(
        model.score(nest_passthrough_columns(docs)).filter(
            F.col("score") >= MIN_QUALITY
        ),
        docs,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute ``n_chars`` for changed rows.

    Every document is kept, even if all of its lines are removed.
    """
    is_changed = F.size("dropped_lines") > 0
    text = F.when(is_changed, F.col("kept_text")).otherwise(F.col("text"))
    cleaned_df = drop_repeated_lines(nest_passthrough_columns(docs)).withColumn(
        "text", text
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_changed, length).otherwise(F.col("others.n_chars"))
        cleaned_df = cleaned_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return restore_columns(cleaned_df, docs)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents match if they share at least 80% of their 5-word shingles. Documents with no words or
    a null id never match and are always kept.
    """
    flagged_df = near_duplicates(
        nest_passthrough_columns(docs), shingle_words=5, threshold=0.8
    )
    return restore_columns(flagged_df.filter("kept"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark."""
    flagged_df = benchmark_overlap(
        nest_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return restore_columns(flagged_df.filter(~F.col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack its chunks into sequences of 1,024 tokens."""
    return pack_documents(docs).pieces


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_prose),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_near_duplicate),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory.

    Each intermediate output is deleted once the next is written, so only the final one remains.
    """
    return _run_stages(spark, [stage for _, stage in STAGES], sf_dir)


@scratch_space()
def _run_stages(spark: SparkSession, stages: Sequence[Stage], sf_dir: str) -> DataFrame:
    *upstream_stages, last_stage = stages
    docs = (
        _run_stages(spark, upstream_stages, sf_dir)
        if upstream_stages
        else read_table(spark, sf_dir, "documents")
    )
    return materialize(last_stage(spark, docs, sf_dir), keep=True)
