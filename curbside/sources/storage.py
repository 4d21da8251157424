"""Where jobs write: tables, CSV exports, models and checkpoints.

All outputs go below one shared work folder taken from the session's
``spark.checkpoint.dir``. Where that is unset (as on a laptop), a folder below
``spark.sql.warehouse.dir`` is used and set as the checkpoint folder. Each
write goes to a fresh run folder, so nothing written earlier is removed; a
table name is a session view that always points at its latest write.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WORK_SUBDIR = "curbside-work"


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write below."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/" + _WORK_SUBDIR
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder: the shared work folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def new_path(spark: SparkSession, kind: str, name: str) -> str:
    """A fresh folder for one write of ``name`` (kind: tables, csv, models)."""
    return f"{work_root(spark)}/{kind}/{name}/{uuid.uuid4().hex}"


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet, register it as view ``name`` and read it back.

    Reading back cuts the lineage, so later steps start from the stored rows
    instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = new_path(spark, "tables", name)
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and read it back.

    Like a checkpoint: later steps start from stored rows, which survive the
    loss of any executor.
    """
    path = new_path(df.sparkSession, "steps", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """``save_table``, and from now on ``latest_table`` gives this write, in other sessions too."""
    path = new_path(df.sparkSession, "tables", name)
    df.write.parquet(path)
    register_model(df.sparkSession, f"table-{name}", name, path)
    stored = df.sparkSession.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def latest_table(spark: SparkSession, name: str) -> DataFrame | None:
    """The latest published write of a table, if there is one."""
    path = latest_model(spark, f"table-{name}", name)
    return spark.read.parquet(path) if path else None


#: Quotes are doubled and white space is kept, as other programs' CSV readers expect.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, name: str) -> str:
    """Export ``df`` as a CSV folder with a header line; returns its path."""
    path = new_path(df.sparkSession, "csv", name)
    df.write.options(**CSV_FORMAT).csv(path)
    return path


def read_csv(spark: SparkSession, paths, schema) -> DataFrame:
    """Read CSV files with a header, using an explicit schema; quoted values may hold line breaks."""
    return spark.read.options(**CSV_FORMAT).option("multiLine", True).schema(schema).csv(paths)


def model_path(spark: SparkSession, name: str) -> str:
    """A fresh folder to save a fitted model to."""
    return new_path(spark, "models", name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file, or of all files in a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()


_REGISTRY_SCHEMA = "key string, path string, saved_at double"


def register_model(spark: SparkSession, name: str, key: str, path: str) -> None:
    """Record that the model ``name`` fitted on ``key`` (a data folder) is saved at ``path``.

    The registry only grows: every record is a new file, so nothing is
    overwritten.
    """
    rec = spark.createDataFrame([(key, path, time.time())], _REGISTRY_SCHEMA)
    rec.coalesce(1).write.mode("append").json(f"{work_root(spark)}/registry/{name}")


def latest_model(spark: SparkSession, name: str, key: str) -> str | None:
    """Path of the most recently registered model ``name`` for ``key``, if any."""
    folder = f"{work_root(spark)}/registry/{name}"
    if not path_exists(spark, folder):
        return None
    rows = (
        spark.read.schema(_REGISTRY_SCHEMA)
        .json(folder)
        .filter(F.col("key") == key)
        .orderBy(F.desc("saved_at"))
        .limit(1)
        .collect()
    )
    if not rows or not path_exists(spark, rows[0].path):
        return None
    return rows[0].path
