"""Base classes that let plain dataclasses act as ``pyspark.ml`` stages."""

from __future__ import annotations

import dataclasses
from abc import abstractmethod
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tabspark.functions.sql_text import quoted
from tabspark.functions.vectors import FEATURES
from tabspark.ml.trees.nodes import Trees, read_trees, write_trees
from tabspark.plans.batches import map_vectors
from tabspark.plans.bounded import collect_mapping
from tabspark.sources.models import load_model, save_model, write_metadata

# A scorer maps a feature matrix with one row per sample to one score per sample.
Scorer = Callable[[np.ndarray], np.ndarray]

FOLD = "fold"
# Sentinel held-out fold that matches no rows, so the model trains on all of them.
NO_FOLD = -1
MAX_CLASSES = 255


class Learner(Estimator):
    """An estimator whose parameters are dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class FoldLearner(Learner):
    """A learner that can fit the models for all folds in shared passes over the data."""

    @abstractmethod
    def fit_folds(self, df: DataFrame, held_out: Sequence[int]) -> list[Model]:
        """Fit one model per entry of ``held_out``, excluding the rows in that ``fold``."""

    def _fit(self, df: DataFrame) -> Model:
        return self.fit_folds(df.withColumn(FOLD, lit(0)), [NO_FOLD])[0]


class FittedStage(Model, MLWritable, MLReadable):
    """A transformer that is saved field by field: plain values as JSON, trees as Parquet."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class BinaryModel(FittedStage):
    """A binary classifier that adds the ``probability`` of class 1 and the corresponding ``prediction``."""

    @abstractmethod
    def scorer(self) -> Scorer:
        """Return a scoring function that can run on executors."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_prediction(
            df.withColumn(
                "probability", map_vectors(self.scorer(), col(FEATURES), "double")
            )
        )


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column: 1 if ``probability`` exceeds 0.5, otherwise 0."""
    return scored_df.withColumn("prediction", expr("int(probability > 0.5D)"))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function, clipping the input to avoid overflow."""
    return 1 / (1 + np.exp(-np.maximum(margin, -700)))


def prepare_training_data(
    df: DataFrame, id_col: str, label_col: str, *, binary: bool
) -> tuple[DataFrame, dict[int, int]]:
    """Validate the labels and return an ``(id, label, fold, features)`` DataFrame and its row count per class."""
    train_df = df.selectExpr(
        f"{quoted(id_col)} AS id", f"int({quoted(label_col)}) AS label", FOLD, FEATURES
    )
    class_counts = collect_mapping(
        train_df.groupBy("label").count(), MAX_CLASSES, "classes"
    )
    if not class_counts:
        raise ValueError("There are no rows to fit")
    if None in class_counts or (binary and not set(class_counts) <= {0, 1}):
        raise ValueError(f"Unusable labels in {label_col!r}: {list(class_counts)}")
    return train_df, {
        label: class_counts.get(label, 0)
        for label in ((0, 1) if binary else sorted(class_counts))
    }


def fit_pipeline(df: DataFrame, *stages: Estimator | Transformer) -> PipelineModel:
    """Fit the stages in order and return the resulting ``PipelineModel``."""
    return Pipeline(stages=list(stages)).fit(df)


class _StageWriter(MLWriter):
    """Writes trees and nested stages to subdirectories and records their relative paths in the metadata."""

    def __init__(self, stage: FittedStage) -> None:
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        names = [field.name for field in dataclasses.fields(self._stage)]
        fields = {
            name: self._stored(getattr(self._stage, name), path, name) for name in names
        }
        write_metadata(self.sparkSession, self._stage, path, {"fields": fields})

    def _stored(self, value: object, path: str, subdir: str) -> object:
        if isinstance(value, Trees):
            write_trees(self.sparkSession, value, f"{path}/{subdir}")
            return {"$trees": subdir}
        if isinstance(value, MLWritable):
            save_model(self.sparkSession, value, f"{path}/{subdir}")
            return {"$stage": subdir}
        if isinstance(value, list):
            return [
                self._stored(item, path, f"{subdir}_{index}")
                for index, item in enumerate(value)
            ]
        return value


class _StageReader(MLReader):
    """Loads a stage saved by ``_StageWriter``."""

    def __init__(self, stage_type: type[FittedStage]) -> None:
        super().__init__()
        self._stage_type = stage_type

    def load(self, path: str) -> FittedStage:
        fields = DefaultParamsReader.loadMetadata(path, self.sparkSession)["fields"]
        return self._stage_type(
            **{name: self._restored(value, path) for name, value in fields.items()}
        )

    def _restored(self, value: object, path: str) -> object:
        match value:
            case {"$trees": subdir}:
                return read_trees(self.sparkSession, f"{path}/{subdir}")
            case {"$stage": subdir}:
                return load_model(self.sparkSession, f"{path}/{subdir}")
            case list():
                return [self._restored(item, path) for item in value]
        return value
