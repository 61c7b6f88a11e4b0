"""Save and load fitted stages and pipelines using the ``pyspark.ml`` directory layout.

Metadata is always written last, so an incomplete save cannot be loaded.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader, MLWriter
from pyspark.sql import SparkSession

from tabspark.plans.bounded import create_local_df
from tabspark.plans.workspace import run_concurrently


def save_model(
    spark: SparkSession, model: Transformer, path: str, *, overwrite: bool = False
) -> None:
    """Save a stage or pipeline in a format readable by both ``load_model`` and its class's ``load`` method."""
    writer = (
        _PipelineWriter(model) if isinstance(model, PipelineModel) else model.write()
    ).session(spark)
    (writer.overwrite() if overwrite else writer).save(path)


def load_model(spark: SparkSession, path: str) -> Transformer:
    """Load a saved stage or pipeline, raising ``FileNotFoundError`` if it is missing or incomplete."""
    try:
        return DefaultParamsReader.loadParamsInstance(path, spark)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(
                f"There is no complete saved model at {path}"
            ) from None
        raise


def write_metadata(
    spark: SparkSession,
    model: Transformer,
    path: str,
    extra_metadata: Mapping[str, object],
) -> None:
    """Complete a save by writing the model's class, UID and any extra metadata needed to load it."""
    metadata = {
        "class": f"{type(model).__module__}.{type(model).__name__}",
        "uid": model.uid,
        **extra_metadata,
    }
    create_local_df(spark, [[json.dumps(metadata)]], "value string").write.text(
        f"{path}/metadata"
    )


class _PipelineWriter(MLWriter):
    """Replacement for PySpark's pipeline writer, which runs one Python task per core, serially, to write metadata."""

    def __init__(self, pipeline: PipelineModel) -> None:
        super().__init__()
        self._pipeline = pipeline

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        stages = self._pipeline.stages
        save_actions = []
        for index, stage in enumerate(stages):
            stage_path = PipelineSharedReadWrite.getStagePath(
                stage.uid, index, len(stages), f"{path}/stages"
            )
            save_actions.append(partial(save_model, spark, stage, stage_path))
        run_concurrently(spark, save_actions)
        params = {"stageUids": [stage.uid for stage in stages], "language": "Python"}
        write_metadata(spark, self._pipeline, path, {"paramMap": params})
