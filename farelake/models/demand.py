"""Daily demand forecasts per pickup location, and clustering of locations by hourly demand."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.times import utc_date, utc_hour
from farelake.rides import valid_trips
from farelake.session import materialise

# Half-life of the exponential decay applied to daily ride counts.
HALF_LIFE_DAYS = 42

# A location's own weekday pattern outweighs the city's once it has this many rides on a weekday.
PRIOR_RIDES = 40

_WEEKDAYS = range(7)
_CLUSTER_SEEDS = range(10)


def forecast_demand(
    trips: DataFrame, train_start: date, train_end: date, horizon_days: int = 14
) -> DataFrame:
    """Return forecast and actual rides per location for ``horizon_days`` after ``train_end``.

    The forecast is the location's recency-weighted mean for the weekday. Most locations have too
    few rides to estimate weekly seasonality, so that mean is shrunk towards the location's level
    times the citywide weekday pattern. The forecast uses only rides up to ``train_end``.
    """
    num_train_days = (train_end - train_start).days + 1
    if num_train_days < len(_WEEKDAYS):
        raise ValueError("a weekly pattern needs at least a week to learn from")
    exposure = [0.0] * len(_WEEKDAYS)
    for age in range(num_train_days):
        exposure[(train_end - timedelta(days=age)).weekday()] += 0.5 ** (
            age / HALF_LIFE_DAYS
        )

    day, rides = F.col("day"), F.col("rides")
    forecast_dates = [
        train_end + timedelta(days=step) for step in range(1, horizon_days + 1)
    ]
    weighted_rides = F.when(
        day <= train_end,
        rides * F.pow(0.5, F.datediff(F.lit(train_end), day) / HALF_LIFE_DAYS),
    )
    mean_exprs = (
        _sum_where(F.weekday(day) == w, weighted_rides) / exposure[w] for w in _WEEKDAYS
    )
    locations = materialise(
        valid_trips(trips)
        .select("pickup_location_id", utc_date("pickup_time").alias("day"))
        .filter(
            F.col("pickup_location_id").isNotNull()
            & day.between(train_start, forecast_dates[-1])
        )
        .groupBy("pickup_location_id", day)
        .agg(F.count("*").alias("rides"))
        .groupBy("pickup_location_id")
        .agg(
            F.min(day).alias("first_ride"),
            F.array(*mean_exprs).alias("means"),
            F.array(
                *(_sum_where(day == target, rides) for target in forecast_dates)
            ).alias("actual"),
        )
        .filter(F.col("first_ride") <= train_end)
    )

    means = [F.col("means")[weekday] for weekday in _WEEKDAYS]
    city_totals = locations.agg(
        *(F.coalesce(F.sum(mean), F.lit(0.0)) for mean in means)
    ).first()

    def forecast(weekday: int) -> Column:
        prior_mean = sum(means) * (city_totals[weekday] / (sum(city_totals) or 1))
        observed = means[weekday] * exposure[weekday]
        expected = prior_mean * exposure[weekday]
        return prior_mean * (observed + PRIOR_RIDES) / (expected + PRIOR_RIDES)

    return (
        locations.withColumn(
            "forecasts", F.array(*(forecast(weekday) for weekday in _WEEKDAYS))
        )
        .select("*", F.posexplode(F.lit(forecast_dates)).alias("step", "forecast_date"))
        .select(
            "pickup_location_id",
            "forecast_date",
            F.get("actual", "step").alias("actual_rides"),
            F.get("forecasts", F.weekday("forecast_date")).alias("forecast_rides"),
        )
    )


def cluster_locations(trips: DataFrame, kinds: int = 4) -> DataFrame:
    """Group pickup locations into up to ``kinds`` clusters by their share of rides per UTC hour.

    K-means runs to convergence, so each centroid is the mean of its members and
    ``centre_distance`` is the distance to the nearest centroid.
    """
    hour = utc_hour("pickup_time")
    profiles = materialise(
        valid_trips(trips)
        .dropna(subset=["pickup_time", "pickup_location_id"])
        .groupBy("pickup_location_id")
        .agg(
            F.count("*").alias("total_rides"),
            F.array(*(F.count_if(hour == h) / F.count("*") for h in range(24))).alias(
                "profile"
            ),
        )
    )
    features = profiles.withColumn("features", array_to_vector("profile"))
    kinds = profiles.select("profile").distinct().limit(kinds).count()
    if kinds < 2:
        clustered = features.withColumn("cluster_id", F.lit(0))
        distance = F.lit(0.0)
    else:
        model = _fit_clusters(features, kinds)
        clustered = model.transform(features)
        centroids = F.lit([centroid.tolist() for centroid in model.clusterCenters()])
        diffs = F.zip_with(
            "profile", F.get(centroids, "cluster_id"), lambda x, mean: x - mean
        )
        distance = F.sqrt(
            F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
        )
    return clustered.select(
        "pickup_location_id",
        "total_rides",
        "cluster_id",
        distance.alias("centre_distance"),
    )


def _fit_clusters(features: DataFrame, kinds: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if it finds fewer than ``kinds`` non-empty clusters."""
    for seed in _CLUSTER_SEEDS:
        kmeans = KMeans(
            k=kinds, predictionCol="cluster_id", tol=0.0, maxIter=1_000, seed=seed
        )
        model = kmeans.fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == kinds:
            return model
    raise RuntimeError(f"k-means did not keep {kinds} clusters from any start")


def _sum_where(condition: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
