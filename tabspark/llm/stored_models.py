"""Classifier persistence, so that a fitted model can be reused across runs."""

from __future__ import annotations

import io
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from tabspark.plans.bounded import create_local_df


class StoredModel:
    """Base class for dataclasses of arrays, persisted as a pickle-free NumPy archive in a single Parquet row."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        archive = io.BytesIO()
        np.savez(archive, **vars(self))
        create_local_df(spark, [[archive.getvalue()]], "arrays binary").write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        with np.load(io.BytesIO(spark.read.parquet(path).first().arrays)) as arrays:
            return cls(**arrays)
