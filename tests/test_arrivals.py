"""Tests for executor-side file discovery: ingest each file once, without collecting the listing."""

import os
from itertools import count

import pytest

from farelake.jobs.trips import TripJobs
from farelake.sources import arrivals
from farelake.sources.arrivals import IngestedFileLog, WatchedFolder
from farelake.storage.location import Location
from farelake.streaming.runner import CheckpointLostError
from tests.measuring import stages_run

BRONZE = "bronze_incremental"


def land_file(folder, name, text="x", modified=None):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / ".draft").write_text(text)
    if modified is not None:
        os.utime(folder / ".draft", (modified, modified))
    (folder / ".draft").rename(folder / name)


def land_rides(tmp_path, ride_ids):
    for ride_id in ride_ids:
        land_file(
            tmp_path / "trip_csv", f"{ride_id % 40}/{ride_id}.csv", f"RideId\n{ride_id}"
        )


def read_bronze_ride_ids(jobs):
    return sorted(
        row.ride_id for row in jobs.lake.read(BRONZE).select("ride_id").collect()
    )


@pytest.fixture
def jobs(spark, tmp_path):
    return TripJobs.at(spark, str(tmp_path), str(tmp_path / "lake"))


@pytest.fixture
def look(spark, tmp_path):
    """Return a function that runs the next trigger on ``in`` and lists each batch's file names."""
    trigger_ids = count()

    def poll_batches(**options):
        folder = WatchedFolder.with_options(Location(spark, tmp_path / "in"), options)
        batches = IngestedFileLog(folder, Location(spark, tmp_path / "taken")).batches(
            next(trigger_ids)
        )
        return [
            sorted(row.file_name for row in files_df.collect())
            for _, files_df in batches
        ]

    return poll_batches


def test_driver_result_size_does_not_scale_with_file_count(spark, tmp_path, jobs):
    result_bytes = []
    for ride_ids in (range(1, 101), range(101, 3_001)):
        land_rides(tmp_path, ride_ids)
        with stages_run(spark) as stages:
            jobs.update(BRONZE)
        result_bytes.append(sum(stage.result_bytes for stage in stages))
    assert result_bytes[1] < 2 * result_bytes[0]
    assert read_bronze_ride_ids(jobs) == list(range(1, 3_001))


@pytest.mark.parametrize("task_files", [100, 3], ids=["one task", "two tasks"])
def test_batches_oldest_files_first_up_to_byte_limit(
    tmp_path, look, monkeypatch, task_files
):
    monkeypatch.setattr(arrivals, "TASK_FILES", task_files)
    for mtime_offset, (name, size) in enumerate(
        {"f": 2, "e": 3, "d": 9, "c": 1, "b": 4, "a": 1}.items()
    ):
        land_file(tmp_path / "in", name, "x" * size, modified=1_000 + mtime_offset)
    assert look(maxbytespertrigger="5") == [["e", "f"], ["d"], ["b", "c"], ["a"]]
    assert look() == []


@pytest.mark.parametrize("glob", ["*", "?.{csv,t{x,s}t}", "[!a-b]*"])
def test_file_discovery_matches_spark_reader(spark, tmp_path, look, glob):
    for name in (
        "a.csv",
        "b.txt",
        "c +%.csv",
        "_x=1/d.csv",
        "_y/e.csv",
        ".f",
        "g._COPYING_",
        "_h",
    ):
        land_file(tmp_path / "in", name)
    land_file(tmp_path / "in", "i.csv", "")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=glob
    )
    paths = reader.load(str(tmp_path / "in")).select("path").collect()
    assert look(pathglobfilter=glob) == [
        sorted(os.path.basename(path) for (path,) in paths)
    ]


def test_max_file_age_is_relative_to_latest_ingested_file(tmp_path, look):
    land_file(tmp_path / "in", "new", modified=10_000)
    assert look(maxfileage="1h") == [["new"]]
    land_file(tmp_path / "in", "late", modified=6_400)
    land_file(tmp_path / "in", "too late", modified=6_399)
    assert look(maxfileage="1h") == [["late"]]


def test_stream_fails_to_start_when_file_log_is_missing(tmp_path, jobs):
    land_rides(tmp_path, [1])
    jobs.update(BRONZE)
    (file_log_path,) = (tmp_path / "lake").glob("**/checkpoint/files")
    file_log_path.rename(tmp_path / "mislaid")
    with pytest.raises(CheckpointLostError):
        jobs.update(BRONZE)


def test_continuous_stream_ingests_new_files_without_collecting_listing(
    spark, tmp_path, jobs
):
    land_rides(tmp_path, range(1, 2_001))
    with jobs.run_continuously("100 milliseconds", BRONZE) as stream:
        with stages_run(spark) as stages:
            stream.catch_up()
        land_rides(tmp_path, [2_001])
        stream.catch_up()
    assert max(stage.result_bytes for stage in stages) < 300_000
    assert read_bronze_ride_ids(jobs) == list(range(1, 2_002))


def test_restart_replays_failed_batch_without_collecting_listing(spark, tmp_path, jobs):
    land_rides(tmp_path, range(1, 2_001))
    # Simulate a corrupt file that cannot be decompressed.
    land_file(tmp_path / "trip_csv", "broken.csv.gz", "not packed")
    with pytest.raises(Exception, match="inflate"):
        jobs.update(BRONZE)
    (tmp_path / "trip_csv" / "broken.csv.gz").unlink()
    land_rides(tmp_path, [2_001])
    with stages_run(spark) as stages:
        jobs.update(BRONZE)
    assert max(stage.result_bytes for stage in stages) < 300_000
    assert read_bronze_ride_ids(jobs) == list(range(1, 2_002))
