"""Run one corpus preparation step, reading a Parquet table and writing to a new directory.

Cleaning steps preserve the input columns, so they can be chained. Only the ``text`` column is
ever modified. Existing output directories are never overwritten.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.decontamination import benchmark_overlap
from farelake.llm.embedding_dedup import near_duplicate_vectors
from farelake.llm.frames import restore_columns, nest_passthrough_columns
from farelake.llm.line_dedup import drop_repeated_lines
from farelake.llm.minhash_dedup import near_duplicates
from farelake.llm.packing import pack_documents
from farelake.llm.personal_data import find_personal_data
from farelake.llm.quality import QualityModel, train_quality_model
from farelake.llm.queries import MIN_QUALITY, MIN_TOXICITY
from farelake.llm.scratch import scratch_space
from farelake.llm.secret_scan import (
    SecretModel,
    label_findings_by_rules,
    train_secret_model,
)
from farelake.llm.spans import redact
from farelake.llm.substring_dedup import drop_repeated_passages
from farelake.llm.toxicity import ToxicityModel, train_toxicity_model
from farelake.session import PARQUET_WRITE_OPTIONS, build_session

# A step returns the DataFrame to write, or None if it saves a model instead.
Step = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected step and clean up its scratch data."""
    args = _build_parser().parse_args(argv)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    with scratch_space():
        result_df = args.step(spark.read.parquet(args.source), args)
        if result_df is not None:
            result_df.write.options(**PARQUET_WRITE_OPTIONS).parquet(args.target)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farelake.llm", description=__doc__)
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, as KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="step")

    def add_step(
        name: str, step: Step, *path_options: str, **defaults: float
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=step.__doc__, description=step.__doc__
        )
        subparser.set_defaults(step=step)
        subparser.add_argument("source", help="the Parquet table to read")
        subparser.add_argument("target", help="the new folder to write")
        for path_option in path_options:
            subparser.add_argument(
                f"--{path_option}",
                required=True,
                help=f"where to find the {path_option}",
            )
        for option, value in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(value), default=value, help=f"default: {value}"
            )
        return subparser

    add_step("dedup-lines", _dedup_lines, min_chars=10)
    add_step("dedup-passages", _dedup_passages, min_bytes=100)
    add_step(
        "dedup-documents", _dedup_similar_documents, shingle_words=5, threshold=0.8
    )
    add_step("dedup-vectors", _dedup_vectors, threshold=0.95)
    add_step(
        "decontaminate", _decontaminate, "benchmark", window=13, min_share=0.05, slop=0
    )
    add_step("train-quality", _train_quality, "labels")
    add_step("filter-quality", _filter_quality, "model", threshold=MIN_QUALITY)
    add_step("train-toxicity", _train_toxicity, "labels")
    add_step("filter-toxicity", _filter_toxicity, "model", threshold=MIN_TOXICITY)
    add_step("train-secrets", _train_secrets).add_argument(
        "--findings", help="reviewed findings to add"
    )
    add_step("redact-secrets", _redact_secrets, "model")
    add_step("redact-personal", _redact_pii).add_argument(
        "--seeds", help="known identifiers"
    )
    add_step("pack", _pack, capacity=1024, end_id=2).add_argument(
        "--tokenizer", help="its JSON file"
    )
    return parser


def _dedup_lines(rows: DataFrame, args: Namespace) -> DataFrame:
    """Remove lines that already appear in an earlier document."""
    deduped_df = drop_repeated_lines(nest_passthrough_columns(rows), args.min_chars)
    return restore_columns(deduped_df.withColumn("text", F.col("kept_text")), rows)


def _dedup_passages(rows: DataFrame, args: Namespace) -> DataFrame:
    """Remove passages seen earlier in the corpus; split multibyte characters become U+FFFD."""
    deduped_df = drop_repeated_passages(nest_passthrough_columns(rows), args.min_bytes)
    text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return restore_columns(deduped_df.withColumn("text", text), rows)


def _dedup_similar_documents(rows: DataFrame, args: Namespace) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    flagged_df = near_duplicates(
        nest_passthrough_columns(rows), args.shingle_words, args.threshold
    )
    return restore_columns(flagged_df.filter("kept"), rows)


def _dedup_vectors(rows: DataFrame, args: Namespace) -> DataFrame:
    """Keep the first row (vec_id, embedding) in each cluster of near-duplicate vectors."""
    input_cols = "vec_id", "embedding"
    flagged_df = near_duplicate_vectors(
        nest_passthrough_columns(rows, input_cols), args.threshold
    )
    return restore_columns(flagged_df.filter("kept"), rows, input_cols)


def _decontaminate(rows: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents with excessive overlap with a benchmark (item_id, text)."""
    benchmark_df = rows.sparkSession.read.parquet(args.benchmark)
    overlap_params = args.window, args.min_share, args.slop
    return restore_columns(
        benchmark_overlap(
            nest_passthrough_columns(rows), benchmark_df, *overlap_params
        ).filter("NOT contaminated"),
        rows,
    )


def _train_quality(rows: DataFrame, args: Namespace) -> None:
    """Train a quality model on labels (doc_id, quality) and save it."""
    spark = rows.sparkSession
    train_quality_model(rows, spark.read.parquet(args.labels)).save(spark, args.target)


def _filter_quality(rows: DataFrame, args: Namespace) -> DataFrame:
    """Keep documents that a saved quality model scores at or above the threshold."""
    model = QualityModel.load(rows.sparkSession, args.model)
    if not model.knows_both_labels:
        raise ValueError(
            f"{args.model} has not learnt from both good and bad documents"
        )
    return restore_columns(
        model.score(nest_passthrough_columns(rows)).filter(
            F.col("score") >= args.threshold
        ),
        rows,
    )


def _train_toxicity(rows: DataFrame, args: Namespace) -> None:
    """Train a toxicity model on labels (doc_id, toxic) and save it."""
    spark = rows.sparkSession
    train_toxicity_model(rows, spark.read.parquet(args.labels)).save(spark, args.target)


def _filter_toxicity(rows: DataFrame, args: Namespace) -> DataFrame:
    """Keep documents that a saved toxicity model scores below the threshold."""
    model = ToxicityModel.load(rows.sparkSession, args.model)
    if not model.calibration.slope:
        raise ValueError(
            f"{args.model} has learnt nothing that tells toxic documents apart"
        )
    return restore_columns(
        model.score(nest_passthrough_columns(rows)).filter(
            F.col("score") < args.threshold
        ),
        rows,
    )


def _train_secrets(rows: DataFrame, args: Namespace) -> None:
    """Train and save a secret detection model from rule-based labels and any reviewed findings."""
    spark = rows.sparkSession
    findings_df = label_findings_by_rules(rows)
    if args.findings:
        reviewed_df = spark.read.parquet(args.findings).select(*findings_df.columns)
        findings_df = findings_df.join(reviewed_df, "value", "left_anti").unionByName(
            reviewed_df
        )
    train_secret_model(findings_df).save(spark, args.target)


def _redact_secrets(rows: DataFrame, args: Namespace) -> DataFrame:
    """Redact secrets detected by the rules or a saved model."""
    scanned_df = SecretModel.load(rows.sparkSession, args.model).scan(
        nest_passthrough_columns(rows)
    )
    return restore_columns(
        redact(scanned_df).withColumn("text", F.col("redacted")), rows
    )


def _redact_pii(rows: DataFrame, args: Namespace) -> DataFrame:
    """Redact PII, including text that resembles the seed identifiers (instance, kind)."""
    seeds_df = rows.sparkSession.read.parquet(args.seeds) if args.seeds else None
    scanned_df = find_personal_data(nest_passthrough_columns(rows), seeds_df)
    return restore_columns(
        redact(scanned_df).withColumn("text", F.col("redacted")), rows
    )


def _pack(rows: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize and pack the documents, producing one row per training sequence."""
    return pack_documents(rows, args.tokenizer, args.capacity, args.end_id).sequences()
