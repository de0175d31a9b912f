"""Numbered model versions, and which of them answers requests from when on.

``root/name`` holds one folder for each version, written by ``save_model``, and the
table ``promotions``.  A version is never changed, so whatever has been scored with it
can be scored again.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.models.features import FeatureSettings
from txnrisk.models.store import load_model, model_exists, save_model
from txnrisk.session import path_exists

PROMOTIONS = "version int, since timestamp, promoted_at timestamp"
#: Key of the training data's fingerprint in a version's settings.
TRAINED_ON = "trained_on"


def _folder(name: str, version: int) -> str:
    return f"{name}/version-{version:06d}"


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A fingerprint of the files under ``paths``: their names, sizes and times of change.

    The files are listed, not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    found = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38)"))).first()
    return f"{found[0]}:{found[1]}"


def latest_version(spark: SparkSession, root: str, name: str) -> int:
    """The highest version number in use under ``root/name``; 0 if there is none."""
    path = os.path.join(root, name)
    if not path_exists(spark, path):
        return 0
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [status.getPath().getName() for status in found]
    return max((int(n.removeprefix("version-")) for n in names if n.startswith("version-")), default=0)


def register(spark: SparkSession, model: PipelineModel, settings: FeatureSettings, root: str, name: str,
             trained_on: str | None = None) -> int:
    """Save a model as the next version of ``name`` and return its number.

    If another job takes the same number first, this one fails and neither model is lost.
    """
    version = latest_version(spark, root, name) + 1
    settings = replace(settings, extra={**settings.extra, TRAINED_ON: trained_on})
    save_model(spark, model, settings, root, _folder(name, version))
    return version


def load_version(spark: SparkSession, root: str, name: str, version: int) -> tuple[PipelineModel, FeatureSettings]:
    """The model and the feature settings of one version."""
    return load_model(spark, root, _folder(name, version))


def version_trained_on(spark: SparkSession, root: str, name: str, trained_on: str) -> int | None:
    """The latest complete version if it has learnt from data with this fingerprint, else None."""
    for version in range(latest_version(spark, root, name), 0, -1):
        if model_exists(spark, root, _folder(name, version)):
            settings = load_version(spark, root, name, version)[1]
            return version if settings.extra.get(TRAINED_ON) == trained_on else None
    return None


def promote(spark: SparkSession, root: str, name: str, version: int, since: dt.datetime | None = None) -> None:
    """Let ``version`` answer the requests received at or after ``since`` (None: all that no later promotion takes)."""
    if not model_exists(spark, root, _folder(name, version)):
        raise ValueError(f"{name} has no version {version}")
    now = dt.datetime.now(dt.timezone.utc)
    (spark.createDataFrame([(version, since, now)], PROMOTIONS).coalesce(1)
     .write.mode("append").parquet(os.path.join(root, name, "promotions")))


def rollout(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The periods of all promotions: version, since (NULL: from the start) and until (NULL: for good).

    Of several promotions from the same time on, the last one counts.
    """
    made = spark.read.schema(PROMOTIONS).parquet(os.path.join(root, name, "promotions"))
    kept = made.groupBy("since").agg(F.max_by("version", "promoted_at").alias("version")).collect()
    kept.sort(key=lambda r: (r["since"] is not None, r["since"]))
    ends = [r["since"] for r in kept[1:]] + [None]
    return spark.createDataFrame([(r["version"], r["since"], end) for r, end in zip(kept, ends)],
                                 "version int, since timestamp, until timestamp")
