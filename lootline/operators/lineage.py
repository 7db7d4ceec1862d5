"""Truncate lineage by writing to shared storage, so intermediate results survive executor loss."""

import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lootline.storage import Storage

_written_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lootline-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/lootline/{label}_{uuid.uuid4().hex[:12]}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` immediately and save it as a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet immediately and return a DataFrame that reads it back.

    Unlike a checkpoint this also resets the optimizer's size estimate, which a loop of self-joins
    would otherwise square in every iteration.
    """
    path = new_checkpoint_path(df.sparkSession, label)
    df.write.parquet(path)
    materialised = df.sparkSession.read.schema(df.schema).parquet(path)
    _written_folders[materialised] = path
    return materialised


def delete_materialised(*dfs: DataFrame) -> None:
    """Delete the files behind results of :func:`materialise`. They must not be read afterwards."""
    for df in dfs:
        Storage(df.sparkSession).remove_folder(_written_folders.pop(df))
