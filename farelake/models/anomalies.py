"""Detect and rank anomalous rides that pass the fixed data quality rules.

Each ride is scored on a few signals. A signal's baseline is its median and spread, both of which
are robust to the anomalies themselves. Flat-fare and metered rides have separate baselines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, epoch_seconds
from farelake.functions.values import is_finite
from farelake.operators.frames import with_computed_once
from farelake.operators.ranking import with_rank
from farelake.rides import valid_trips
from farelake.schemas import CHARGES, FLAT_FARE_TARIFF, RIDE_FACTS, RIDE_KEY
from farelake.session import materialise

# Minimum spread for each signal. Totals usually match their charges to the cent, so without a
# floor any difference would get an infinite anomaly score.
MIN_SPREADS = {
    "price_per_mile": 0.3,
    "distance": 0.7,
    "speed": 0.4,
    "total_against_charges": 0.05,
    "pickup_date": 30.0,
}

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class SignalBaseline:
    """The median and robust standard deviation of a signal for one fare type."""

    signal: str
    flat_fare: bool
    centre: float
    spread: float


def find_suspicious(trips: DataFrame) -> DataFrame:
    """Fit baselines to the trips and rank the outliers."""
    return rank_suspicious(score_trips(trips, fit_baselines(trips)))


def fit_baselines(trips: DataFrame) -> list[SignalBaseline]:
    """Fit a baseline per signal and fare type from approximate quartiles, in a single pass."""
    quartile_exprs = (
        F.percentile_approx(
            F.when(is_finite(F.col(name)), F.col(name)), [0.25, 0.5, 0.75], 1_000
        )
        for name in MIN_SPREADS
    )
    baselines = []
    for flat_fare, *quartiles in (
        _with_signals(trips).groupBy("flat_fare").agg(*quartile_exprs).collect()
    ):
        for (signal, min_spread), values in zip(MIN_SPREADS.items(), quartiles):
            if values:
                q1, median, q3 = values
                spread = max((q3 - q1) / _IQR_PER_STDDEV, min_spread)
                baselines.append(SignalBaseline(signal, flat_fare, median, spread))
    return baselines


def score_trips(trips: DataFrame, baselines: list[SignalBaseline]) -> DataFrame:
    """Score each valid trip by its largest absolute robust z-score, with that signal as the reason.

    Ties go to the last signal in alphabetical order. A NaN value gets an infinite score.
    """

    def robust_z_score(signal: str) -> Column:
        result = F.lit(None).cast("double")
        for baseline in baselines:
            if baseline.signal == signal:
                z = F.abs(F.col(signal) - baseline.centre) / baseline.spread
                result = F.when(F.col("flat_fare") == baseline.flat_fare, z).otherwise(
                    result
                )
        return result

    z_scores = {
        signal: robust_z_score(signal) for signal in sorted(MIN_SPREADS, reverse=True)
    }
    max_z_score = F.col("worst")
    reason = F.coalesce(
        *(F.when(z == max_z_score, signal) for signal, z in z_scores.items())
    )
    scored = with_computed_once(
        _with_signals(trips), {"worst": F.greatest(*z_scores.values())}
    )
    return scored.select(
        *RIDE_KEY,
        *RIDE_FACTS,
        F.nanvl(max_z_score, F.lit(float("inf"))).alias("anomaly_score"),
        reason.alias("reason"),
    )


def rank_suspicious(scored: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Rank the trips that score at least ``threshold``, with ``anomaly_rank`` 1 for the highest.

    Equal scores share a rank. A clock reset scores higher than any price anomaly, so
    ``reason_rank`` also ranks each trip among those with the same reason.
    """
    suspicious = materialise(scored.filter(F.col("anomaly_score") >= threshold))
    ranked = materialise(with_rank(suspicious, "anomaly_score", "anomaly_rank"))
    ranked = with_rank(ranked, "anomaly_score", "reason_rank", within=["reason"])
    return ranked.select("anomaly_rank", "reason_rank", *scored.columns)


def _with_signals(trips: DataFrame) -> DataFrame:
    """Add signal columns to the valid trips. Ratios are log-scaled to make deviations symmetric."""
    amount = F.col("total_amount")
    miles = F.col("trip_distance")
    seconds = epoch_seconds("drop_time") - epoch_seconds("pickup_time")
    charges = sum(F.col(name) for name in CHARGES)
    # Clamp the duration, so a ride that ends before it starts appears impossibly fast.
    hours = F.when(seconds < 0.1, 0.1).otherwise(seconds) / SECONDS_PER_HOUR
    signals = {
        "flat_fare": F.col("ratecode_id").eqNullSafe(FLAT_FARE_TARIFF),
        "price_per_mile": F.log(amount) - F.log1p(miles),
        "distance": F.log(miles),
        "speed": F.log(miles / hours),
        "total_against_charges": F.log(
            amount / F.when(charges < 0.01, 0.01).otherwise(charges)
        ),
        "pickup_date": epoch_seconds("pickup_time") / SECONDS_PER_DAY,
    }
    return with_computed_once(valid_trips(trips), signals)
