"""Fare prediction from trip distance, timestamps, tariff and payment type.

No monetary column is a feature, so the model can also price rides with missing or wrong amounts.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.times import epoch_seconds, utc_hour
from farelake.functions.values import is_finite_positive
from farelake.schemas import CARD_PAYMENT, FLAT_FARE_TARIFF, RARE_TARIFFS

# Outliers lie more than this many interquartile ranges beyond the quartiles, on a log scale.
_IQR_MULTIPLIER = 3.0

# Leaves room to multiply a distance by any price without overflow.
_OVERFLOW_MILES = 1e290

_DAY_PARTS = 6


def train(trips: DataFrame) -> PipelineModel:
    """Fit the fare as a linear function of miles and minutes per tariff and payment type.

    Amounts and distances that are a hundred times too large would dominate a least-squares fit, so
    IQR bounds are computed first. Rides with an outlier price per mile or distance are excluded,
    and an outlier pace marks the duration as invalid. The remaining rides are binned and averaged,
    and the regression is fitted to those bins, weighted by ride count.
    """
    usable = trips.filter(
        is_finite_positive("total_amount") & is_finite_positive("trip_distance")
    )
    usable = usable.withColumns(_ride_attribute_columns())
    # Add one mile to account for the base fare, which would make short rides look like outliers.
    metrics = (
        "ln(total_amount / (miles + 1))",
        "ln(miles)",
        "ln(clocked / (miles + 1))",
    )
    quartile_exprs = (
        F.percentile_approx(F.expr(metric), [0.25, 0.75], 1_000) for metric in metrics
    )
    quartiles = usable.agg(*quartile_exprs).first()
    if quartiles[0] is None:
        raise ValueError(
            "no trip with a finite, positive amount and distance to learn from"
        )
    valid_price, valid_distance, valid_pace = map(
        _within_iqr_bounds_sql, metrics, quartiles
    )

    minutes_sql = f"IF({valid_pace}, clocked, 0)"
    duration_cleaner = SQLTransformer(
        statement=f"SELECT *, {minutes_sql} AS minutes FROM __THIS__"
    )
    bins = (
        duration_cleaner.transform(usable.filter(valid_price).filter(valid_distance))
        .groupBy(
            "tariff",
            "by_card",
            "day_part",
            F.ceil(F.col("miles") * 2),
            F.ceil("minutes"),
        )
        .agg(
            F.count("*").alias("rides"),
            *(F.avg(name).alias(name) for name in ("miles", "minutes", "total_amount")),
        )
    )
    regression = LinearRegression(
        labelCol="total_amount",
        weightCol="rides",
        predictionCol="predicted_amount",
        solver="normal",
        regParam=1e-3,
    )
    fare_model = regression.fit(
        bins.select("total_amount", "rides", _features().alias("features"))
    )
    return PipelineModel([duration_cleaner, fare_model])


def predict(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add a finite ``predicted_amount`` to the trips that have a finite, positive distance."""
    duration_cleaner, fare_model = model.stages
    prepared = trips.filter(is_finite_positive("trip_distance")).withColumns(
        _ride_attribute_columns()
    )
    predictions = fare_model.transform(
        duration_cleaner.transform(prepared).withColumn("features", _features())
    )
    return predictions.select(*trips.columns, "predicted_amount")


def _within_iqr_bounds_sql(metric: str, quartiles: list[float] | None) -> str:
    """Return a SQL predicate that is true when ``metric`` is within the outlier bounds."""
    if quartiles is None:
        return "false"
    q1, q3 = quartiles
    margin = max(_IQR_MULTIPLIER * (q3 - q1), math.log(3))
    return f"{metric} BETWEEN {q1 - margin}D AND {q3 + margin}D"


def _ride_attribute_columns() -> dict[str, Column]:
    """Return ride attributes. Unknown codes default to metered cash; ``clocked`` is in minutes."""
    tariff = F.col("ratecode_id")
    return {
        "miles": F.least("trip_distance", F.lit(_OVERFLOW_MILES)),
        "clocked": (epoch_seconds("drop_time") - epoch_seconds("pickup_time")) / 60,
        "tariff": F.when(
            tariff.isin(FLAT_FARE_TARIFF, *RARE_TARIFFS), tariff
        ).otherwise(0),
        "by_card": F.col("payment_type").eqNullSafe(CARD_PAYMENT),
        "day_part": F.coalesce(
            F.floor(utc_hour("pickup_time") * _DAY_PARTS / 24), F.lit(0)
        ),
    }


def _features() -> Column:
    miles = F.col("miles")
    minutes = F.col("minutes")
    card = F.col("by_card").cast("double")
    flat, *rare = (
        _indicator("tariff", tariff) for tariff in (FLAT_FARE_TARIFF, *RARE_TARIFFS)
    )
    metered_miles = (1 - flat) * miles
    return array_to_vector(
        F.array(
            metered_miles,
            (1 - flat) * minutes,
            _indicator("minutes", 0) * metered_miles,
            flat,
            card,
            card * flat,
            card * metered_miles,
            *rare,
            *(tariff * miles for tariff in rare),
            *(_indicator("day_part", part) for part in range(1, _DAY_PARTS)),
        )
    )


def _indicator(column: str, value: int) -> Column:
    return (F.col(column) == value).cast("double")
