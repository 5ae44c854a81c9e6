"""Queries that run each corpus operator on full tables and report counts and digests.

The data directory contains the Parquet tables ``documents``, ``labels`` (``doc_id``, ``quality``,
``toxic``), ``benchmark`` and ``embeddings``. Digests are lower-case hex SHA-256, so two runs can be
compared without storing their output text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import personal_data, secret_scan
from farelake.llm.decontamination import benchmark_overlap
from farelake.llm.embedding_dedup import near_duplicate_vectors
from farelake.llm.frames import total_span_length, text_bytes
from farelake.llm.line_dedup import drop_repeated_lines
from farelake.llm.minhash_dedup import near_duplicates
from farelake.llm.packing import pack_documents
from farelake.llm.quality import train_quality_model
from farelake.llm.substring_dedup import drop_repeated_passages
from farelake.llm.toxicity import train_toxicity_model

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; report line counts and the remaining text's digest."""
    return drop_repeated_lines(_read_documents(spark, data_dir), min_chars=10).select(
        "doc_id",
        "n_lines",
        _array_size("dropped_lines").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII rule matches per document and list all spans, including model detections."""
    scanned_df = personal_data.find_personal_data(_read_documents(spark, data_dir))
    return _build_span_report(
        scanned_df, personal_data.PII_KINDS, order=("rank", "start")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 25% of labels from training."""
    documents = _read_documents(spark, data_dir)
    model = train_toxicity_model(
        documents, _read_training_labels(spark, data_dir), rate_corpus=True
    )
    return _build_score_report(model.score(documents), MIN_TOXICITY)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 13-grams; flag 5% or more as contaminated."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return benchmark_overlap(
        _read_documents(spark, data_dir), benchmark, 13, min_share=0.05
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% of labels."""
    documents = _read_documents(spark, data_dir)
    model = train_quality_model(documents, _read_training_labels(spark, data_dir))
    return _build_score_report(model.score(documents), MIN_QUALITY)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's neighbour count and connected component at cosine similarity >= 0.95."""
    vectors = read_table(spark, data_dir, "embeddings")
    components_df = near_duplicate_vectors(vectors, threshold=0.95)
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise secret rule matches per document and list all spans, including model detections.

    The model is trained on rule-labelled findings from the same corpus.
    """
    documents = _read_documents(spark, data_dir)
    model = secret_scan.train_secret_model(
        secret_scan.label_findings_by_rules(documents)
    )
    return _build_span_report(
        model.scan(documents), secret_scan.SECRET_KINDS, order=("start", "rank")
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's connected component at 3-word shingle Jaccard similarity >= 0.85."""
    components_df = near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop 100-byte substrings seen earlier; report counts and the remaining bytes' digest."""
    return drop_repeated_passages(
        _read_documents(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        total_span_length("removed").alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenised documents into 1,024-token sequences and report each chunk's position."""
    packing = pack_documents(_read_documents(spark, data_dir), capacity=1024, end_id=2)
    return packing.pieces.drop("token_ids")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _build_score_report(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def _build_span_report(
    df: DataFrame, kinds: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Count and hash rule matches, and list all spans as ``kind:start:end`` sorted by ``order``."""
    kinds_array = F.array(*map(F.lit, kinds))

    def to_sort_struct(span: Column) -> Column:
        sort_keys = {
            "rank": F.array_position(kinds_array, span["kind"]),
            "start": span["start"],
        }
        text = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            *(sort_keys[key].alias(key) for key in order), text.alias("text")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sort_struct))["text"], ","
        )

    def filter_by_kind(kind: str) -> Column:
        return F.filter(rule_spans, lambda span: span["kind"] == kind)

    rule_spans = F.filter("spans", lambda span: ~span["learnt"])
    return df.select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")
