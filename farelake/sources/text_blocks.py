"""Read landed text files in line-aligned blocks so that large files can be split across tasks.

Spark's text source also splits files, but it exposes neither a file's header to each task nor
whether the last line was newline-terminated. These tasks only read bytes: each block is well-formed
CSV prefixed with its file's header, and is parsed and cast downstream by built-in functions.
"""

from __future__ import annotations

import codecs
import io
import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.sources.uris import FileOpener

BLOCK_BYTES = 8 * 2**20
TASK_BYTES = 128 * 2**20

# Compression codecs by file extension. One task decompresses a file; parsing runs in parallel.
CODECS = {
    "bz2": "bz2",
    "deflate": "gzip",
    "gz": "gzip",
    "gzip": "gzip",
    "lz4": "lz4",
    "zst": "zstd",
    "zstd": "zstd",
}

# (line number offset, contribution to the file's line count, block content)
_Block = tuple[int, int, bytes]


def read_blocks(
    files_df: DataFrame, has_header: bool = True, numbered: bool = False
) -> DataFrame:
    """Expand each (``uri``, ``size_bytes``) row into one row per block, adding ``csv_text``.

    Every file yields at least one block, and compression does not affect block boundaries. If
    ``numbered`` is true, ``lines_before`` is the line offset of ``csv_text`` within the file, which
    requires an extra counting pass. Otherwise it is null. Only blocks from compressed files are
    shuffled, because each such file is read by a single task.
    """
    is_compressed = F.substring_index("uri", ".", -1).isin(*CODECS)
    max_offset = F.when(is_compressed, 0).otherwise(
        F.greatest(F.col("size_bytes") - 1, F.lit(0))
    )
    offsets = F.explode(
        F.sequence(F.lit(0).cast("bigint"), max_offset, F.lit(BLOCK_BYTES))
    )
    total_bytes, num_compressed = (
        n or 0
        for n in files_df.agg(F.sum("size_bytes"), F.count_if(is_compressed)).first()
    )
    num_tasks = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / TASK_BYTES),
    )

    def read_ranges(ranges_df: DataFrame) -> DataFrame:
        schema = (
            f"{ranges_df.schema.toDDL()}, skipped bigint, lines bigint, csv_text binary"
        )
        fetch = partial(_fetch_blocks, BLOCK_BYTES, has_header)
        return ranges_df.repartition(num_tasks, "uri", "start").mapInArrow(
            fetch, schema
        )

    def split_into_blocks(df: DataFrame) -> DataFrame:
        ranges_df = df.withColumn("start", offsets).withColumn(
            "earlier", F.lit(None).cast("bigint")
        )
        if numbered:
            counts_df = (
                read_ranges(ranges_df)
                .groupBy(*ranges_df.columns)
                .agg(F.sum("lines").alias("lines"))
            )
            running_total = F.sum("lines").over(
                Window.partitionBy("uri").orderBy("start")
            )
            ranges_df = counts_df.withColumn(
                "earlier", running_total - F.col("lines")
            ).drop("lines")
        return read_ranges(ranges_df)

    blocks_df = split_into_blocks(files_df.filter(~is_compressed))
    if num_compressed:
        decompressed_df = split_into_blocks(files_df.filter(is_compressed))
        blocks_df = blocks_df.unionByName(
            decompressed_df.repartition(num_tasks, "uri", "skipped")
        )
    lines_before = (F.col("earlier") + F.col("skipped")).alias("lines_before")
    return blocks_df.select(
        *files_df.columns, lines_before, F.col("csv_text").cast("string")
    )


def _fetch_blocks(
    block_bytes: int, has_header: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Attach blocks to their byte range rows, flushing once ``block_bytes`` are buffered."""
    opener = FileOpener()

    def read_range(uri: str, start: int) -> Iterator[_Block]:
        with opener.open(uri) as raw:
            codec = raw.size() and CODECS.get(uri.rpartition(".")[2])
            file = io.BufferedReader(
                pa.CompressedInputStream(raw, codec) if codec else raw
            )
            yield from islice(
                _iter_blocks(file, start, block_bytes, has_header), None if codec else 1
            )

    for batch in batches:
        buffer, buffered_bytes = [], 0
        for row_index, byte_range in enumerate(
            batch.select(["uri", "start"]).to_pylist()
        ):
            for block in read_range(**byte_range):
                buffer.append((row_index, *block))
                buffered_bytes += len(block[-1])
                if buffered_bytes >= block_bytes:
                    yield _with_blocks(batch, buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield _with_blocks(batch, buffer)


def _iter_blocks(
    file: io.BufferedReader, start: int, size: int, has_header: bool
) -> Iterator[_Block]:
    """Yield blocks from byte offset ``start``. A line belongs to the block in which it starts."""
    header, blank_lines, position = b"", 0, 0
    if file.peek(3).startswith(codecs.BOM_UTF8):
        position = len(file.read(3))
    while has_header and (header := file.readline()).lstrip(b" ") in (b"\n", b"\r\n"):
        blank_lines = blank_lines + 1
        position = position + len(header)
    position += len(header)
    if start > position:
        file.seek(start - 1)
        position = start - 1 + len(file.readline())

    # Only the first range counts the header and leading blank lines; repeated headers don't count.
    line_offset = blank_lines if start == 0 else -int(has_header)
    leading_lines = blank_lines + has_header if start == 0 else 0
    while True:
        body = file.read(max(start + size - position, 0))
        if body and not body.endswith(b"\n"):
            body += file.readline()
        line_count = body.count(b"\n")
        yield line_offset, leading_lines + line_count, header + body
        if not file.peek(1):
            return
        start = start + size
        position = position + len(body)
        line_offset = line_offset + line_count
        leading_lines = 0


def _with_blocks(ranges: pa.RecordBatch, blocks: list[tuple]) -> pa.RecordBatch:
    indices, *columns = zip(*blocks, strict=True)
    names = [*ranges.schema.names, "skipped", "lines", "csv_text"]
    return pa.record_batch(
        [*ranges.take(list(indices)).columns, *map(pa.array, columns)], names
    )
