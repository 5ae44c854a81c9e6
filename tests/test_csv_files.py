"""Tests for landing, listing and parsing CSV files. The malformed inputs are synthetic."""

import bz2
import csv
import gzip
import io
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from farelake.functions.csv_cells import parse_cell, split_cells
from farelake.jobs.trips import TripJobs
from farelake.queries import csv_intake, csv_intake_sql
from farelake.sources import csv_files, text_blocks
from farelake.sources.landing import IntakeTime, land_files, list_files
from tests.building import utc
from tests.comparing import assert_matches_sql, assert_rows_equal

ARCHIVE_SCHEMA = "file_name string, landed_at timestamp, csv_text string"

CONVERSIONS = [
    (
        IntegerType(),
        {"7": 7, " -7 ": -7, "+007": 7, "2.00": 2, "2147483647": 2**31 - 1},
        ["", " ", "2.5", "2.", "2147483648", "1e1", "\t7", "7\r", "٧", "1 2"],
    ),
    (LongType(), {"9223372036854775807.0": 2**63 - 1}, ["9223372036854775808"]),
    (
        DoubleType(),
        {"1.5": 1.5, ".5": 0.5, "5.": 5.0, " -1E-2": -0.01},
        ["NaN", "Infinity", "1d", "0x1p3", "1.2.3", "12,50", "$14.30", ".", "e5"],
    ),
    (
        TimestampType(),
        {
            "2024-02-29 23:59:59": utc("2024-02-29 23:59:59"),
            " 2024-03-10T02:30:00.123456789Z": utc("2024-03-10 02:30:00.123456"),
        },
        [
            "2024",
            "2024-01-01",
            "2023-02-29 10:00:00",
            "2024-01-01 24:00:00",
            "0000-01-01 00:00:00",
        ],
    ),
    (StringType(), {" a ": " a ", " ": " "}, [""]),
]


@pytest.mark.parametrize(("data_type", "good", "bad"), CONVERSIONS)
def test_parse_cell_accepts_only_standard_formats(spark, data_type, good, bad):
    expected = good | dict.fromkeys(bad)
    cells_df = spark.createDataFrame([(text,) for text in expected], "cell string")
    assert_rows_equal(
        cells_df.select("cell", parse_cell(F.col("cell"), data_type)), expected.items()
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_cells_round_trips_csv_writer_output(spark, quoting):
    rows = [
        ["", "", ""],
        ['"', ",", '","'],
        [" a", "\\", "b "],
        ['say "x", ' * 20_000, "", "z"],
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(rows)
    lines_df = spark.createDataFrame(
        [(line,) for line in buffer.getvalue().split("\n")[:-1]], ["line"]
    )
    assert [
        row[0] for row in lines_df.select(split_cells(F.col("line"))).collect()
    ] == rows


def make_jobs_with_files(spark, tmp_path, files, **settings):
    """Land ``files`` (name to bytes) with an mtime of 1970-01-02 and return their ``TripJobs``."""
    folder = tmp_path / "landing" / "trip_csv"
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
        os.utime(folder / name, (86_400, 86_400))
    return TripJobs.at(spark, str(folder.parent), str(tmp_path / "lake"), **settings)


@pytest.mark.parametrize(
    ("name", "pack", "block_bytes"),
    [
        ("a+b c.csv", bytes, 2**20),
        ("a+b c.csv", bytes, 100),
        ("[a]%20{b}*#?.csv", bytes, 7),
        ("a.csv.gz", gzip.compress, 2**20),
        ("a.csv.bz2", bz2.compress, 100),
    ],
)
def test_ingestion_and_audit_are_independent_of_splitting_and_compression(
    spark, tmp_path, monkeypatch, name, pack, block_bytes
):
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", block_bytes)
    header = "Total_Amount,ride id,RIDEID"
    lines = [" "] * 200 + [
        header,
        *(f"{n}.5,{n},0" for n in range(100)),
        header,
        "1.0",
        "2.0,7\r",
    ]
    jobs = make_jobs_with_files(
        spark, tmp_path, {name: pack("\r\n".join(lines).encode("utf-8-sig"))}
    )

    bronze_df = jobs.update("bronze_incremental").read("bronze_incremental")
    assert_rows_equal(
        bronze_df.select("ride_id", "total_amount"),
        [*((n, n + 0.5) for n in range(100)), (None, None), (None, 1.0), (None, 2.0)],
    )
    provenance_df = bronze_df.select("file_name", "created_on").distinct()
    assert_rows_equal(provenance_df, [(name, utc("1970-01-02 00:00"))])
    bad_cells_df = jobs.publish_reports("csv_bad_cells").read("csv_bad_cells")
    assert_rows_equal(
        bad_cells_df.select("line_number", "raw_text"),
        [(302, "Total_Amount"), (302, "ride id"), (304, "7\r")],
    )


def test_compressed_file_blocks_are_distributed_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 100)
    monkeypatch.setattr(text_blocks, "TASK_BYTES", 500)
    ids = [str(n) for n in range(1000)]
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress("\n".join(["RideId", *ids]).encode())
    )
    blocks_df = text_blocks.read_blocks(
        list_files(spark, str(tmp_path), with_uris=True)
    )
    partition_ids, texts = zip(
        *blocks_df.select(F.spark_partition_id(), "csv_text").collect()
    )
    assert len(set(partition_ids)) > 1
    assert sorted(line for text in texts for line in text.split()[1:]) == sorted(ids)


def test_audits_list_empty_and_compressed_files_and_flag_only_duplicates_with_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 8)
    text = b"RideId\n1\n2\n3\n4\n5\nx\n"
    files = {
        "a.csv": text,
        "b.csv.gz": gzip.compress(text),
        "c.csv": b"",
        "d.csv.gz": b"",
    }
    jobs = make_jobs_with_files(
        spark, tmp_path, files | dict.fromkeys(["e.csv", "f.csv"], b"RideId\r\n \r\n")
    )
    reports = jobs.publish_reports("csv_file_validation", "resent_csv_files")
    assert_rows_equal(
        reports.read("csv_file_validation").select(
            "file_name", "data_lines", "bad_cells"
        ),
        [("a.csv", 6, 1), ("b.csv.gz", 6, 1)]
        + [(name, 0, 0) for name in ("c.csv", "d.csv.gz", "e.csv", "f.csv")],
    )
    duplicates_df = reports.read("resent_csv_files").select(
        "file_name", "first_file_name"
    )
    assert_rows_equal(duplicates_df, [("b.csv.gz", "a.csv")])


def test_reader_options_set_csv_dialect_and_limit_batch_size(spark, tmp_path):
    options = {
        "Sep": "|",
        "quote": "'",
        "header": "false",
        "nullValue": "-",
        "timestampFormat": "dd/MM/yyyy HH:mm",
        "pathGlobFilter": "*.csv",
        "maxBytesPerTrigger": "1",
    }
    files = {
        "a.csv": b"1|-|31/01/2024 23:30|x|||'O''Hara|\"2\"'|-",
        "b.csv": b"2",
        "c.txt": b"3",
    }
    jobs = make_jobs_with_files(spark, tmp_path, files, csv_options=options)
    bronze_df = jobs.update("bronze_incremental").read("bronze_incremental")
    assert_rows_equal(
        bronze_df.select(
            "ride_id", "pickup_time", "cab_number", "driver_license_number"
        ),
        [(1, utc("2024-01-31 23:30"), 'O\'Hara|"2"', None), (2, None, None, None)],
    )
    assert len(jobs.lake.open("bronze_incremental").latest().segments) == 2
    bad_cells_df = jobs.publish_reports("csv_bad_cells").read("csv_bad_cells")
    assert_rows_equal(bad_cells_df, [("a.csv", 1, "drop_time", "x")])
    with pytest.raises(ValueError, match="cleansource"):
        make_jobs_with_files(spark, tmp_path, {}, csv_options={"cleanSource": "delete"})


def test_wall_clock_ingestion_time_applies_correction_with_old_mtime(spark, tmp_path):
    for name, amount in (("first.csv", 20), ("correction.csv", 10)):
        text = f"RideId,TotalAmount,TripDistance\n1,{amount},1".encode()
        jobs = make_jobs_with_files(
            spark, tmp_path, {name: text}, intake=IntakeTime.CLOCK
        )
        silver_df = jobs.update("silver_incremental").read("silver_incremental")
    assert_rows_equal(silver_df.select("total_amount"), [(10.0,)])


def test_later_runs_report_schema_drift_without_updating_stored_schema(spark, tmp_path):
    assert make_jobs_with_files(spark, tmp_path, {}).check_csv_schema().isEmpty()
    assert (
        make_jobs_with_files(spark, tmp_path, {"a": b"Id,Fare,Note\n1,2.5,x"})
        .check_csv_schema()
        .isEmpty()
    )
    make_jobs_with_files(
        spark, tmp_path, {"b": b"note,FARE,i_d\n7,3,2"}
    ).check_csv_schema()
    jobs = make_jobs_with_files(
        spark, tmp_path, {"c": b"Id,Fare,Tip\n3000000000, ,", "d": b"\n"}
    )
    for _ in range(2):
        assert_rows_equal(
            jobs.check_csv_schema(),
            [
                ("c", "id", "retyped", "int", "bigint"),
                ("c", "note", "missing", "string", None),
                ("c", "tip", "added", None, None),
            ],
        )
    assert jobs.lake.open("csv_schema").latest().table_version == 0


def test_file_with_old_mtime_is_still_ingested(spark, tmp_path):
    folder = tmp_path / "landing" / "trip_csv"
    jobs = TripJobs.at(spark, str(folder.parent), str(tmp_path / "lake"))
    jobs.update("bronze_incremental")
    for ride_id, mtime in ((1, 1_700_000_000), (2, 1_000)):
        (folder / f"{ride_id}.csv").write_text(f"RideId\n{ride_id}")
        os.utime(folder / f"{ride_id}.csv", (mtime, mtime))
        jobs.update("bronze_incremental")
    assert_rows_equal(
        jobs.lake.read("bronze_incremental").select("ride_id"), [(1,), (2,)]
    )


def test_landing_preserves_content_and_listing_skips_marker_files(spark, tmp_path):
    folder = tmp_path / "landing folder"
    texts = {"_ö.csv": "a,b\r\n—", "empty.csv": "", "../up.csv": "x\n"}
    archive_df = spark.createDataFrame(
        [(n, utc("2024-01-01"), t) for n, t in texts.items()], ARCHIVE_SCHEMA
    )
    assert list_files(spark, str(folder)).isEmpty()
    for _ in range(2):
        land_files(archive_df, str(folder))
    (folder / "_SUCCESS").touch()
    (folder / "no files").mkdir()
    (folder / "by hand.csv").write_text("y")
    texts["by hand.csv"] = "y"

    listed_files = list_files(spark, str(folder)).collect()
    assert sorted(file.file_name for file in listed_files) == sorted(texts)
    for file in listed_files:
        with open(file.file_path, "rb") as handle:
            assert handle.read() == texts[file.file_name].encode()
        assert file.size_bytes == os.path.getsize(file.file_path) and file.modified_at


def test_ingests_mix_of_large_and_small_files(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 5_000)
    bronze_df = csv_intake.bronze_csv_ingest(spark, sample_dir)
    assert_matches_sql(bronze_df, sample_dir, csv_intake_sql.BRONZE_CSV_INGEST)


def test_audit_of_large_archived_files_matches_reference_sql(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(csv_files, "SPREAD_TEXT_BYTES", 10)
    validation_df = csv_intake.csv_file_validation(spark, odd_dir)
    assert_matches_sql(validation_df, odd_dir, csv_intake_sql.CSV_FILE_VALIDATION)
