"""Session helpers: shared scratch folders and table paths."""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Where `land` wrote each table still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet dataset `name` inside `data_dir`."""
    return os.path.join(data_dir, f"{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that land intermediate data, stream checkpoints or model folders put them
    here, so that every executor sees them and a lost executor loses nothing. When the
    setting is absent and Spark runs in local mode, a fresh folder is made and
    registered; on a cluster an absent setting is an error, because a machine-local
    folder would not be visible to the other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root, named after its purpose."""
    root = shared_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def land(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so a lost executor loses nothing."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    landed = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[landed] = path
    return landed


def forget(landed: DataFrame) -> None:
    """Remove the files of a table that `land` wrote and that nothing reads any more."""
    path = _folders.pop(landed)
    sc = landed.sparkSession.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(sc._jsc.hadoopConfiguration()).delete(place, True)
