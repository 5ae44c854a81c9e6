"""Monitor nightly deliveries for anomalies that row-level rules cannot detect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.times import utc_date
from farelake.operators.expectations import meets_all
from farelake.operators.joins import join_on_keys
from farelake.rides import TRIP_DROP_RULES
from farelake.session import materialise

# Maximum number of delivery days in the baseline. Alerts require at least half as many.
BASELINE_DAYS = 14


def delivery_health(feed: DataFrame) -> DataFrame:
    """Compare each vendor's row count per UTC ingestion date with its ``usual_rows`` baseline.

    The baseline is the median over the vendor's most recent days with deliveries, so neither a
    single spike nor a long outage distorts it. Each vendor has a row for every date from its first
    delivery to the feed's latest. ``alert`` is ``missing``, ``low_volume``, ``high_volume``,
    ``many_rejects``, or null if there is no anomaly.
    """
    rows = F.col("row_count")
    rejected = F.col("rejected_rows")
    baseline = F.col("usual_rows")
    baseline_window = Window.partitionBy("vendor_id", rows > 0).orderBy("intake_date")
    baseline_window = baseline_window.rowsBetween(1 - BASELINE_DAYS, 0)
    prior_window = Window.partitionBy("vendor_id").orderBy("intake_date")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    has_baseline = (rows > 0) & (
        F.count("*").over(baseline_window) >= BASELINE_DAYS // 2
    )
    metrics = {"usual_rows": rows, "usual_share": F.try_divide(rejected, rows)}
    medians = {
        name: F.when(has_baseline, F.percentile(metric, 0.5).over(baseline_window))
        for name, metric in metrics.items()
    }
    alert = (
        F.when(
            _significantly_exceeds(baseline, rows),
            F.when(rows == 0, "missing").otherwise("low_volume"),
        )
        .when(_significantly_exceeds(rows, baseline), "high_volume")
        .when(
            _significantly_exceeds(rejected, rows * F.col("usual_share")),
            "many_rejects",
        )
    )
    return (
        _daily_counts(feed)
        .withColumns(medians)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(prior_window)
                for name in medians
            }
        )
        .withColumn("alert", alert)
        .drop("usual_share")
    )


def _daily_counts(feed: DataFrame) -> DataFrame:
    counts = materialise(
        feed.groupBy("vendor_id", utc_date("created_on").alias("intake_date")).agg(
            F.count("*").alias("row_count"),
            F.count_if(~meets_all(TRIP_DROP_RULES)).alias("rejected_rows"),
        )
    )
    max_date = F.lit(counts.agg(F.max("intake_date")).first()[0]).cast("date")
    date_spine = (
        counts.groupBy("vendor_id")
        .agg(F.sequence(F.min("intake_date"), max_date).alias("days"))
        .select("vendor_id", F.explode("days").alias("intake_date"))
    )
    joined = join_on_keys(date_spine, counts, date_spine.columns, "left")
    return joined.fillna(0, ["row_count", "rejected_rows"])


def _significantly_exceeds(count: Column, reference: Column) -> Column:
    """Check that ``count`` is over twice ``reference`` and the difference exceeds Poisson noise."""
    return (count > 2 * reference) & (count - reference > 3 * F.sqrt(count))
