"""Entry points for refreshing and maintaining the trip and zone tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from farelake.functions.csv_cells import CELL_TYPES
from farelake.jobs import side_loads
from farelake.jobs.csv_schema import detect_csv_schema_drift
from farelake.jobs.reports import declare_reports
from farelake.operators.conform import SchemaMismatch
from farelake.operators.joins import anti_join
from farelake.operators.upkeep import compact, data_folders
from farelake.plans import taxi
from farelake.plans.continuous import ContinuousUpdate
from farelake.plans.datasets import Dataset, Pipeline, PipelineError, Stored
from farelake.plans.gate import WITHDRAWN_FILES, WithdrawalPolicy
from farelake.plans.update import Update
from farelake.sources.landing import IntakeTime, Landing
from farelake.storage.lake import Lake
from farelake.storage.table import Table
from farelake.storage.versions import Batch, Version

_SILVER = taxi.SILVER_INCREMENTAL.name
_INCREMENTAL_GOLD = (taxi.GOLD_BY_DATE_CURRENT.name, taxi.GOLD_BY_ZONE.name)


@dataclass(frozen=True)
class TripJobs:
    """The taxi pipeline bound to a landing folder and a lake.

    Every job can be run again after any failure. One that fails, for instance with
    ``RuleViolation`` on a null or non-positive ride id, leaves Silver and Gold as they were.
    """

    pipeline: Pipeline
    lake: Lake
    landing: Landing
    retries: int = 0

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        landing_root: str,
        output_root: str,
        database: str | None = None,
        retries: int = 0,
        csv_options: Mapping[str, str] | None = None,
        intake: IntakeTime = IntakeTime.FILE,
    ) -> TripJobs:
        """Create the jobs for an environment; test and production differ only in these values."""
        landing = replace(
            Landing.under(landing_root), csv_options=csv_options or {}, intake=intake
        )
        lake = Lake(spark, output_root, database)
        return cls(taxi.taxi_pipeline(landing), lake, landing, retries)

    def declaring(self, *datasets: Dataset) -> TripJobs:
        """Return a copy with the given datasets added, replacing any with the same name."""
        return replace(self, pipeline=self.pipeline.replacing(*datasets))

    def storing(self, locations: Mapping[str, str]) -> TripJobs:
        """Return a copy that stores the named tables at the given external locations."""
        tables = [self.pipeline[name] for name in locations]
        if non_table_names := [
            table.name for table in tables if not isinstance(table, Stored)
        ]:
            raise PipelineError(
                f"{non_table_names[0]} is not a table, so it has no location"
            )
        return self.declaring(
            *(
                replace(t, spec=replace(t.spec, location=locations[t.name]))
                for t in tables
            )
        )

    def leading_to(self, *datasets: str) -> TripJobs:
        """Return a copy limited to the given datasets and their upstream dependencies."""
        return replace(self, pipeline=self.pipeline.leading_to(*datasets))

    def update(self, *datasets: str, withdraw: bool = False) -> Update:
        """Update the named datasets and their dependencies, or all datasets if none are named.

        ``withdraw`` resumes a stream that failed on invalid ride ids by quarantining those rows.
        """
        jobs = self.leading_to(*datasets) if datasets else self
        return jobs._update(
            withdrawal=WithdrawalPolicy.ALL if withdraw else WithdrawalPolicy.NONE
        ).run()

    def refresh_complete(self) -> Update:
        """Reload all landed Parquet trips and overwrite Bronze, Silver and both aggregates."""
        return self.update(taxi.GOLD_BY_LOCATION.name, taxi.GOLD_BY_DATE.name)

    def refresh_zones(self) -> Update:
        """Overwrite the zone table from the landed zone file and validate it."""
        return self.update(taxi.ZONES_SILVER.name)

    def refresh_incremental(self) -> Update:
        """Ingest new CSV files through Bronze into Silver, recompute both aggregates, then stop."""
        return self.update(*_INCREMENTAL_GOLD)

    def run_continuously(
        self, interval: str = "30 seconds", *datasets: str
    ) -> ContinuousUpdate:
        """Return a context manager that keeps ``datasets`` updated (default: both aggregates)."""
        pipeline = self.pipeline.leading_to(*(datasets or _INCREMENTAL_GOLD))
        return ContinuousUpdate(pipeline, self.lake, interval, self.retries)

    def restate_zones(self) -> Update:
        """Load a new version of the zone file and refresh its dependents; trips are unchanged."""
        return self._update().run(self.pipeline.dependents(taxi.ZONES_BRONZE.inputs[0]))

    def summarise_zone_editions(self) -> Update:
        """Load all zone list versions and aggregate rides using the version valid at ride time."""
        jobs = self.declaring(*taxi.ZONE_HISTORY)
        return jobs._update().run([dataset.name for dataset in taxi.ZONE_HISTORY])

    def follow_silver(self) -> Update:
        """Incrementally refresh the current location aggregate from changed Silver buckets."""
        jobs = self.declaring(taxi.GOLD_BY_LOCATION_CURRENT)
        return jobs._update(by_differences=True).run(
            [taxi.GOLD_BY_LOCATION_CURRENT.name]
        )

    def apply_changes(
        self, changes_df: DataFrame, batch: Batch | None = None
    ) -> Version:
        """Validate raw change records with the stream's view and upsert them into Silver."""
        update = self._update()
        flow = update.flow(_SILVER)
        update.run(
            [_SILVER], {_SILVER: lambda silver: flow.load(silver, changes_df, batch)}
        )
        return self._silver.latest()

    def seed_silver(self) -> Version:
        """Seed the incremental Silver table from landed Parquet trips, unless already seeded."""
        if self._silver.latest().has_applied(side_loads.SEED):
            return self._silver.latest()
        return self.apply_changes(self._seed(), side_loads.SEED)

    def merge_backfill(self, backfill_df: DataFrame) -> Update:
        """Merge valid manually entered backfill files into Silver and recompute the aggregates.

        The merge is idempotent: previously merged rows have no effect.
        """
        backfill_table = side_loads.ingest_backfill(self.lake, backfill_df)
        update = self._update()
        latest_version = backfill_table.latest()
        batch = Batch(backfill_table.spec.name, latest_version.table_version)

        def merge(silver: Table) -> None:
            pending_df = backfill_table.appended(
                silver.head().progress.get(batch.writer), latest_version
            ).read()
            update.flow(_SILVER).load(silver, pending_df, batch)

        return (
            update
            if self._silver.latest().has_applied(batch)
            else update.change(_SILVER, merge)
        )

    def rebuild_silver(self) -> Update:
        """Rebuild the incremental Silver table using the pipeline's current rules.

        The old table's seed and backfills are reapplied, and retracted data stays excluded. Readers
        see the old table until rows, stream progress and aggregates are replaced atomically. Later
        runs resume from that state.
        """
        update = self._update(withdrawal=WithdrawalPolicy.EARLIER)

        def reload_silver(silver: Table) -> None:
            batches = {side_loads.SEED: seed_df for seed_df in self._applied_seed()}
            for table in self._raw_tables():
                version = table.latest()
                batches[Batch(table.spec.name, version.table_version)] = table.read(
                    version
                )
            update.flow(_SILVER).reload(silver, batches)

        return update.change(_SILVER, reload_silver)

    def withdraw_files(self, files_df: DataFrame) -> Update:
        """Retract the source files in the ``file_name`` column, as if they were never ingested.

        Their rows are deleted from Bronze, each affected ride reverts to its highest-precedence
        remaining version, and the changes are published together with the aggregates. Later runs
        skip files with these names.
        """
        update = self._update()
        retracted_table = self.lake.table(WITHDRAWN_FILES)
        files_df = files_df.select("file_name").distinct()
        if anti_join(files_df, retracted_table.read(), files_df.columns).isEmpty():
            return update

        def retract(silver: Table) -> None:
            staged_retractions, *raw_tables = (
                update.joining(_SILVER, table)
                for table in (retracted_table, *self._raw_tables())
            )
            staged_retractions.append(
                anti_join(
                    files_df,
                    staged_retractions.read(staged_retractions.head()),
                    files_df.columns,
                )
            )
            flow = update.flow(_SILVER)
            seed_dfs = self._applied_seed()
            side_loads.withdraw_files(
                flow, silver, staged_retractions.read(), raw_tables, seed_dfs
            )

        update.change(_SILVER, retract)
        self.lake.name_table(self._raw_tables()[0])
        return update

    def add_bronze_column(self, name: str, data_type: DataType) -> Version:
        """Add a CSV column to the Bronze schema; it is null for existing rows.

        Running streams continue: ingestion populates the column and readers keep their old schema.
        """
        if not isinstance(data_type, CELL_TYPES):
            raise SchemaMismatch(
                name, f"cannot be read from CSV as {data_type.simpleString()}"
            )
        bronze = self.lake.open(taxi.BRONZE_INCREMENTAL.name)
        version = bronze.add_column(name, data_type)
        self.lake.name_table(bronze)
        return version

    def compact_bronze(self) -> Version:
        """Compact small files in the incremental Bronze table."""
        bronze = self.lake.open(taxi.BRONZE_INCREMENTAL.name)
        version = compact(bronze)
        self.lake.name_table(bronze)
        return version

    def check_csv_schema(self) -> DataFrame:
        """Store the baseline CSV schema on the first run and report schema drift on later runs."""
        return detect_csv_schema_drift(self.lake, self.landing)

    def list_folders(self, name: str, retained_versions: int) -> DataFrame:
        """List a table's data directories and whether retained versions or readers need each."""
        return data_folders(
            self.lake.open(name), retained_versions, self.lake.readers_at(name)
        )

    def publish_reports(self, *names: str) -> Update:
        """Recompute the named reports from the current tables, or all reports if none are named."""
        reports = {
            report.name: report for report in declare_reports(self.landing.dialect)
        }
        if unknown_names := sorted(set(names) - set(reports)):
            raise PipelineError(
                f"{unknown_names[0]} is none of the reports: {', '.join(reports)}"
            )
        jobs = self.declaring(*(reports[name] for name in names or reports))
        return jobs._update().run(only=names or reports)

    @property
    def _silver(self) -> Table:
        return self.lake.table(self.pipeline[_SILVER].spec)

    def _update(self, **options: object) -> Update:
        return Update(self.pipeline, self.lake, self.retries, **options)

    def _seed(self) -> DataFrame:
        return side_loads.to_seed_changes(
            taxi.parquet_trips(self.landing).read(self.lake.spark)
        )

    def _applied_seed(self) -> list[DataFrame]:
        return (
            [self._seed()] if self._silver.head().has_applied(side_loads.SEED) else []
        )

    def _raw_tables(self) -> list[Table]:
        """Return the Bronze table, followed by the backfill table if it exists."""
        bronze = self._update().flow(_SILVER).feed()
        if not isinstance(bronze, Table):
            raise PipelineError(
                f"{_SILVER} reads no stored table that could be read again"
            )
        backfill_table = self.lake.table(side_loads.BRONZE_BACKFILL)
        return [bronze, backfill_table] if backfill_table.exists() else [bronze]
