"""Read CSV files whose column order varies between files.

Landed files of any size, compressed or not, and archived file contents share one line splitter, which
attaches the file's header metadata to each line. Lines end with LF or CRLF, blank lines are skipped,
and the first non-blank line is the header.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions.csv_cells import (
    DEFAULT_DIALECT,
    Dialect,
    normalize_header,
    is_blank,
    parse_cell,
    split_cells,
)
from farelake.operators.conform import name_key
from farelake.operators.frames import union_by_name, with_computed_once
from farelake.sources.arrivals import WatchedFolder
from farelake.sources.landing import (
    IntakeTime,
    Landing,
    intake_time,
    list_files,
    stored_name,
)
from farelake.sources.text_blocks import read_blocks
from farelake.storage.location import Location

# An archived file is a single column value. Above this size, its lines are parsed across tasks.
SPREAD_TEXT_BYTES = 8 * 2**20

PROVENANCE = ("file_name", "created_on")

_LEADING_BLANK_LINES = r"^(?: *+\r?+\n)*+"


def stream_csv_files(spark: SparkSession, landing: Landing) -> WatchedFolder:
    """Stream a metadata row for each landed file without opening it; see :func:`read_rows`."""
    folder = Location(spark, landing.csv_trips)
    folder.make_folder()
    return WatchedFolder.with_options(folder, landing.stream_options)


def read_rows(
    files: DataFrame, schema: StructType, now: datetime, landing: Landing
) -> DataFrame:
    """Parse files from :func:`stream_csv_files`, mapping columns to ``schema`` by header name.

    ``file_name`` and ``created_on`` hold the file's name and ingestion time, which is ``now`` if
    ``landing`` uses clock time. Nothing is cached, and only compressed files are shuffled.
    """
    dialect = landing.dialect
    data_schema = StructType(
        [field for field in schema if field.name not in PROVENANCE]
    )
    created_on = (
        F.lit(now) if landing.intake is IntakeTime.CLOCK else F.col("landed_at")
    )
    blocks = read_blocks(files, dialect.header)
    blocks = blocks.select("file_name", created_on.alias("created_on"), "csv_text")
    lines = _explode_lines(
        blocks, dialect, positions=column_positions(F.col("header"), data_schema)
    )
    parsed_columns = {
        f.name: parse_cell(F.col(f.name), f.dataType, dialect) for f in data_schema
    }
    return (
        lines.filter(F.col("line").isNotNull())
        .withColumn("cells", split_cells(F.col("line"), dialect))
        .select(*declared_cells(data_schema), *PROVENANCE)
        .withColumns(parsed_columns)
    )


def read_landed_texts(spark: SparkSession, landing: Landing) -> DataFrame:
    """Read all landed files, including empty and compressed ones, as numbered blocks for audits."""
    files = list_files(spark, landing.csv_trips, with_uris=True)
    landed_at = intake_time(stored_name(F.col("uri")), F.col("modified_at")).alias(
        "landed_at"
    )
    files = files.select("uri", "size_bytes", "file_name", landed_at)
    return read_blocks(files, landing.dialect.header, numbered=True)


def split_lines(
    contents: DataFrame, dialect: Dialect = DEFAULT_DIALECT, **header_exprs: Column
) -> DataFrame:
    """Split archived files, or blocks of landed files, into ``line_number`` and ``cells``.

    ``header_exprs`` are expressions over ``header``, the file's normalised column names. They are
    evaluated once per file or block and repeated on its lines. Every file or block, even an empty
    one, also produces one row with null cells in place of its header.
    """
    if "lines_before" in contents.columns:
        blocks = contents.select("file_name", "lines_before", "csv_text")
        lines = _explode_lines(blocks, dialect, **header_exprs)
        lines = lines.withColumn(
            "line_number", F.col("lines_before") + F.col("line_number")
        )
    else:
        contents = contents.select("file_name", "csv_text")
        is_large = F.octet_length("csv_text") > SPREAD_TEXT_BYTES
        small_file_lines = _explode_lines(
            contents.filter(~is_large), dialect, **header_exprs
        )
        large_file_lines = _explode_lines(
            contents.filter(is_large), dialect, **header_exprs
        )
        lines = union_by_name(
            [small_file_lines, large_file_lines.hint("rebalance", "line_number")]
        )
    cells = split_cells(F.col("line"), dialect).alias("cells")
    return lines.select("file_name", *header_exprs, "line_number", cells)


def has_data_line(dialect: Dialect = DEFAULT_DIALECT) -> Column:
    """Check whether ``csv_text`` contains a line that is neither blank nor the header."""
    header_pattern = rf"[^\n]*+\n{_LEADING_BLANK_LINES[1:]}" if dialect.header else ""
    return F.col("csv_text").rlike(f"{_LEADING_BLANK_LINES}{header_pattern} *+[^ ]")


def column_positions(header: Column, schema: StructType) -> Column:
    """Return the 1-based position of each schema column's first match in ``header``, or 0 if none."""
    positions = (F.array_position(header, name_key(field.name)) for field in schema)
    return F.array(*positions).cast("array<int>")


def declared_cells(schema: StructType) -> list[Column]:
    """Extract each schema column's raw string from ``cells`` using ``positions``; null if absent."""
    return [
        F.expr(f"get(cells, positions[{index}] - 1) AS `{field.name}`")
        for index, field in enumerate(schema)
    ]


def _explode_lines(
    files: DataFrame, dialect: Dialect, **header_exprs: Column
) -> DataFrame:
    """Explode ``csv_text`` into rows of ``line_number`` and ``line``; a header's line is null."""
    passthrough_columns = [name for name in files.columns if name != "csv_text"]
    text = F.col("csv_text")
    line_index = F.col("line_index")
    header_index = F.col("header_index")
    if not dialect.header:
        files = files.withColumn(
            "csv_text", F.concat(F.lit(f"{dialect.implied_header}\n"), text)
        )
    # Splitting on a single literal character is several times faster than on a regex.
    lines = F.when(text.contains("\r"), F.split(text, r"\r?\n")).otherwise(
        F.split(text, "\n")
    )
    leading_blank_count = F.regexp_count(
        F.regexp_extract(text, _LEADING_BLANK_LINES, 0), F.lit("\n")
    )
    split_files = files.select(
        *passthrough_columns,
        lines.alias("lines"),
        leading_blank_count.alias("header_index"),
    )
    return (
        with_computed_once(
            split_files,
            {"header": normalize_header(F.get("lines", header_index), dialect)},
        )
        .withColumns(header_exprs)
        .select("*", F.posexplode_outer("lines").alias("line_index", "line"))
        .filter((line_index == header_index) | ~is_blank(F.col("line")))
        .select(
            *passthrough_columns,
            *header_exprs,
            (line_index + int(dialect.header)).cast("bigint").alias("line_number"),
            F.when(line_index > header_index, F.col("line")).alias("line"),
        )
    )
