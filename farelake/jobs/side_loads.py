"""Out-of-band changes to the incremental Silver table.

These are the initial seed, backfills and file retractions. Each uses the same validated flow as the
stream and is safe to retry after a failure at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.expectations import fail_rules, filter_valid_rows
from farelake.operators.frames import union_by_name
from farelake.operators.joins import semi_join, anti_join
from farelake.operators.upkeep import remove_rows
from farelake.plans.flow import Flow
from farelake.plans.gate import exclude_withdrawn_files
from farelake.rides import VALID_RIDE_ID
from farelake.schemas import BRONZE_TRIP, RIDE_KEY
from farelake.session import materialise
from farelake.storage.lake import Lake
from farelake.storage.table import Table
from farelake.storage.versions import Batch, TableSpec

SEED = Batch("seed", 0)

BRONZE_BACKFILL = TableSpec(
    "bronze_backfill", BRONZE_TRIP, comment="The rows of every accepted backfill file"
)
REJECTED_BACKFILL_FILES = "refused_backfill_files"


def to_seed_changes(trips_df: DataFrame) -> DataFrame:
    """Convert trips to changes with a null ingestion time, so streamed versions take precedence."""
    return trips_df.withColumn("created_on", F.lit(None).cast("timestamp"))


def ingest_backfill(lake: Lake, backfill_df: DataFrame) -> Table:
    """Append rows from valid backfill files, skipping rows that are already stored.

    Backfills are entered manually, so one invalid ride id makes the whole file unreliable. Such a
    file is rejected entirely and listed in :data:`REJECTED_BACKFILL_FILES` for re-entry.
    """
    bronze = lake.table(BRONZE_BACKFILL)
    backfill_df = exclude_withdrawn_files(lake, bronze.bind(backfill_df))
    rejected_files_df = lake.publish(
        REJECTED_BACKFILL_FILES, find_files_with_invalid_ride_ids(backfill_df)
    )
    accepted_df = anti_join(backfill_df, rejected_files_df, ["file_name"])
    new_rows_df = anti_join(accepted_df, bronze.read(), backfill_df.columns)
    if not (bronze.exists() and new_rows_df.isEmpty()):
        bronze.append(new_rows_df)
    return bronze


def find_files_with_invalid_ride_ids(df: DataFrame) -> DataFrame:
    """Return total and invalid row counts for each file with a null or non-positive ride id."""
    return (
        df.groupBy("file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~VALID_RIDE_ID.holds()).alias("bad_ride_ids"),
        )
        .filter(F.col("bad_ride_ids") > 0)
    )


def withdraw_files(
    flow: Flow,
    silver: Table,
    files_df: DataFrame,
    raw_tables: list[Table],
    seed_dfs: list[DataFrame],
) -> None:
    """Retract the files in ``files_df`` from Silver, then delete their rows from ``raw_tables``.

    Only the affected rides are recomputed, from their remaining versions. The raw tables are
    updated last because they are needed to identify those rides.
    """
    changes_df = union_by_name(
        [*(table.read(table.head()) for table in raw_tables), *seed_dfs]
    )
    affected_keys_df = materialise(
        semi_join(changes_df, files_df, ["file_name"]).select(*RIDE_KEY).distinct()
    )
    # Rows with an invalid id never reached Silver; the stream decides whether to fail on them.
    versions_df = filter_valid_rows(
        semi_join(changes_df, affected_keys_df, RIDE_KEY), fail_rules(flow.view.rules)
    )
    flow.load(silver, versions_df, restated=affected_keys_df)
    for table in raw_tables:
        remove_rows(table, files_df, ["file_name"])
