"""Save and load model parameters as one Parquet row, so any storage Spark supports can be used."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, kind: str, **values: ArrayLike) -> None:
    """Write the named arrays and model ``kind`` under ``path``, failing if already present."""
    archive = io.BytesIO()
    np.savez(archive, **values)
    row = pa.table({"kind": [kind], "archive": [archive.getvalue()]})
    spark.createDataFrame(row).write.parquet(f"{path}/parameters")


def load_arrays(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    """Load arrays written by :func:`save_arrays`; raise ``ValueError`` if ``kind`` differs."""
    row = spark.read.parquet(f"{path}/parameters").first()
    if row.kind != kind:
        raise ValueError(f"{path} holds a {row.kind} model, not a {kind} model")
    with np.load(io.BytesIO(row.archive), allow_pickle=False) as archive:
        return dict(archive)
