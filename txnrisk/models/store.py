"""Saving and loading a model together with its feature settings.

A model lives in a folder named after it: the fitted ``PipelineModel`` and a
one-row JSON file with the settings, both written through Spark so any
cluster file system works.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from txnrisk.models.features import FeatureSettings


def model_path(root: str, name: str) -> str:
    """Folder of the model ``name`` under ``root``."""
    return os.path.join(root, name)


def save_model(spark: SparkSession, model: PipelineModel, settings: FeatureSettings,
               root: str, name: str, overwrite: bool = False) -> str:
    """Save the fitted pipeline and its feature settings under ``root/name``."""
    path = model_path(root, name)
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(os.path.join(path, "pipeline"))
    mode = "overwrite" if overwrite else "errorifexists"
    (spark.createDataFrame([(settings.to_json(),)], "settings string")
     .coalesce(1).write.mode(mode).text(os.path.join(path, "settings")))
    return path


def load_model(spark: SparkSession, root: str, name: str) -> tuple[PipelineModel, FeatureSettings]:
    """Load the pipeline and feature settings saved under ``root/name``."""
    path = model_path(root, name)
    text = spark.read.text(os.path.join(path, "settings")).first()[0]
    pipeline = PipelineModel.read().session(spark).load(os.path.join(path, "pipeline"))
    return pipeline, FeatureSettings.from_json(text)


def model_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether a complete model (settings written last) is saved under ``root/name``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(os.path.join(model_path(root, name), "settings", "_SUCCESS"))
    return p.getFileSystem(conf).exists(p)
