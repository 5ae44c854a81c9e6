"""Training and batch inference jobs for the ride amount model."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.models import amounts
from farelake.storage.lake import Journal, Lake, new_run_id


class ModelNotTrained(LookupError):
    """Raised when the lake has no trained model for pricing trips."""


def train_amount_model(lake: Lake, trips_df: DataFrame, before: datetime) -> None:
    """Train on trips picked up before the cutoff; register the model only once fully saved."""
    run_id = new_run_id()
    amounts.train(trips_df.filter(F.col("pickup_time") < before)).save(
        _folder(lake, run_id)
    )
    _get_model_log(lake).record(
        run_id, [{"run_id": run_id, "trained_before": before.isoformat()}]
    )


def price_trips(lake: Lake, trips_df: DataFrame, since: datetime) -> DataFrame:
    """Return trips picked up at or after ``since`` with the latest model's ``predicted_amount``."""
    run_id = _get_model_log(lake).read().agg(F.max("run_id")).first()[0]
    if run_id is None:
        raise ModelNotTrained(f"no amount model has been trained in {lake.root.path}")
    model = PipelineModel.load(_folder(lake, run_id))
    return amounts.predict(model, trips_df.filter(F.col("pickup_time") >= since))


def _get_model_log(lake: Lake) -> Journal:
    return lake.journal("amount_models", "run_id string, trained_before timestamp")


def _folder(lake: Lake, run_id: str) -> str:
    return (lake.root / "amount_models" / run_id).path
