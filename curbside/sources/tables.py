"""Source tables and their cleaned forms.

The order feed lands with repeats: exact copies and re-sent rows with a later
``loaded_ts``. Order lines repeat as exact copies. Every job reads through the
functions here so that each order and each line counts once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources import storage

# Tables whose row count does not grow with the data (menu 99, truck 299,
# locations 656, weather about 21,900 city-days, segment titles 5). Joins may
# broadcast them without a size check.
FIXED_TABLES = ("menu", "truck", "locations", "weather_daily", "segment_titles")

#: Bytes of source files whose rows one task gets when a whole table is shuffled.
BYTES_PER_TASK = 4 * 1024**2

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "truck_id",
    "location_id",
    "order_ts",
    "order_currency",
    "order_total",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one source table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def partitions_for(spark: SparkSession, data_dir: str, name: str) -> int:
    """Shuffle partitions for all rows of a table: more than the session's number where a task would get too much."""
    size = storage.size_in_bytes(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / BYTES_PER_TASK))


def spread(df: DataFrame, data_dir: str, name: str, key: str) -> DataFrame:
    """Rows derived from a table, dealt out by ``key`` if the session's partitions would get too much each."""
    n = partitions_for(df.sparkSession, data_dir, name)
    return df.repartition(n, key) if n > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A fixed-size table, marked for broadcast joins."""
    if name not in FIXED_TABLES:
        raise ValueError(f"{name} is not a fixed-size table")
    return F.broadcast(read_table(spark, data_dir, name))


def first_loaded_orders(header: DataFrame, columns=None) -> DataFrame:
    """One row per order_id: the earliest landed copy, with ``first_loaded_ts``.

    Rows with the same order_id and loaded_ts are exact copies, so taking each
    column from the row with the smallest loaded_ts is deterministic. Each
    column is its own ``min_by`` over primitive values, which keeps the
    aggregation hash-based with a map-side partial step and lets the scan read
    only the columns a job needs.
    """
    cols = [c for c in (columns or ORDER_COLUMNS) if c != "order_id"]
    picked = header.groupBy("order_id").agg(
        *[F.min_by(F.col(c), F.col("loaded_ts")).alias(c) for c in cols],
        F.min("loaded_ts").alias("first_loaded_ts"),
    )
    return picked


def orders(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Orders, once per order_id (without the landing timestamp); optionally only ``columns``."""
    return first_loaded_orders(read_table(spark, data_dir, "order_header"), columns).drop("first_loaded_ts")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines, once per order_detail_id (repeats are exact copies)."""
    return read_table(spark, data_dir, "order_detail").dropDuplicates(["order_detail_id"])


def lines_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines, once per order_detail_id, with all lines of an order in one partition.

    Copies of a line belong to one order, so sums per order need no further shuffle.
    """
    n = partitions_for(spark, data_dir, "order_detail")
    return read_table(spark, data_dir, "order_detail").repartition(n, "order_id").dropDuplicates(["order_id", "order_detail_id"])


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loyalty member register (one row per customer_id)."""
    return read_table(spark, data_dir, "customer_loyalty")


def member_orders(spark: SparkSession, data_dir: str, order_df: DataFrame | None = None) -> DataFrame:
    """Orders placed by registered members (customer_id present in the register)."""
    o = order_df if order_df is not None else orders(spark, data_dir)
    m = members(spark, data_dir).select("customer_id")
    return o.join(m, "customer_id", "left_semi")


def survey_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truck survey answers, once per response_id."""
    return read_table(spark, data_dir, "truck_survey").dropDuplicates(["response_id"])
