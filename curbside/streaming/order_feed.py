"""The order feed as a stream: a clean order table kept by upsert, and additive daily and monthly tables.

The feed is a folder that receives order_header files as they land. A
Structured Streaming query reads it and, per micro-batch:

1. keeps one row per order_id in the batch (earliest ``loaded_ts``) and looks
   its orders up among those already merged, reading only the order months that
   the batch holds. New orders are stored; a known order is stored again only if
   this copy landed earlier, as a correction of its first landing time;
2. derives the additive deltas of the new orders: orders, sales, new
   member-days, orders and sales per truck and month, and what each member did
   on each day;
3. records the batch's folder in the feed's commit list.

Readers see committed folders only. A batch that failed half-way is written
again to a new folder, and one that is replayed after its commit is skipped, so
neither loses nor repeats anything. The order table takes the earliest landing
time of each order, whatever order the batches came in.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from curbside.plans import member_days
from curbside.sources.storage import path_exists

FEED_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("truck_id", LongType()),
        StructField("location_id", LongType()),
        StructField("order_ts", TimestampNTZType()),
        StructField("order_currency", StringType()),
        StructField("order_total", DecimalType(18, 4)),
        StructField("loaded_ts", TimestampNTZType()),
    ]
)


_COMMIT_SCHEMA = "batch_id long, folder string"
_ORDERS_SCHEMA = (
    "order_id long, customer_id long, truck_id long, location_id long, order_ts timestamp_ntz, order_currency string, "
    "order_total decimal(18,4), first_loaded_ts timestamp_ntz, is_new boolean, order_month date"
)
_DAILY_SCHEMA = "order_date date, guest_orders long, member_orders long, sales decimal(28,4), new_members long"
_TRUCK_MONTH_SCHEMA = "truck_id long, year int, month int, orders long, sales decimal(28,4)"


class OrderFeed:
    """Folders of one order-feed pipeline below ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.commits = f"{self.root}/commits"
        self.checkpoint = f"{self.root}/_checkpoint"

    def committed(self, spark: SparkSession) -> dict[int, str]:
        """The folder name of each merged batch."""
        if not path_exists(spark, self.commits):
            return {}
        return {row.batch_id: row.folder for row in spark.read.schema(_COMMIT_SCHEMA).json(self.commits).collect()}

    def read(self, spark: SparkSession, part: str, schema: str, folders: list[str] | None = None) -> DataFrame:
        """One part (orders, daily or truck_month) of all merged batches, or of those in ``folders``."""
        folders = list(self.committed(spark).values()) if folders is None else folders
        if not folders:
            return spark.createDataFrame([], schema).limit(0)  # known to be empty, so joins with it cost nothing
        base = f"{self.root}/{part}"
        return spark.read.schema(f"{schema}, batch string").option("basePath", base).parquet(*[f"{base}/{x}" for x in folders])


def _first_landed(rows: DataFrame) -> DataFrame:
    """The row of each order_id that landed first; rows of one order and time are copies.

    Few orders land twice, so rows are dealt out as they are and sorted once, instead of being reduced before that.
    """
    landings = Window.partitionBy("order_id").orderBy("first_loaded_ts")
    places = rows.repartition("order_id").withColumn("_place", F.row_number().over(landings))
    return places.filter("_place = 1").drop("_place")


def _known_orders(spark: SparkSession, feed: OrderFeed, months: DataFrame) -> DataFrame:
    """The orders merged before in any of ``months``."""
    folders = list(feed.committed(spark).values())
    known = feed.read(spark, "orders", _ORDERS_SCHEMA, folders)
    return known.filter(F.col("order_month").isin([row.order_month for row in months.distinct().collect()])) if folders else known


def merge_batch(spark: SparkSession, feed: OrderFeed, batch: DataFrame, batch_id: int) -> None:
    """Upsert one micro-batch into the clean order table and store its deltas; a merged batch is skipped."""
    if batch_id in feed.committed(spark):
        return
    folder = f"batch={batch_id}-{uuid.uuid4().hex}"
    month = F.coalesce(F.trunc(F.to_date("order_ts"), "month"), F.lit("1900-01-01").cast("date"))
    rows = _first_landed(batch.withColumnRenamed("loaded_ts", "first_loaded_ts")).withColumn("order_month", month)
    known = _known_orders(spark, feed, batch.select(month.alias("order_month")))
    landed = known.groupBy("order_id").agg(F.min("first_loaded_ts").alias("known_ts"), F.lit(True).alias("known"))
    merged = (
        rows.join(landed, "order_id", "left")
        .withColumn("is_new", F.col("known").isNull())
        .filter(F.col("is_new") | (F.col("first_loaded_ts") < F.col("known_ts")))
    )
    columns = [field.name for field in spark.createDataFrame([], _ORDERS_SCHEMA).schema]
    # Few tasks write to one month, so that a batch leaves few files.
    by_month = merged.select(*columns).hint("rebalance", "order_month")
    by_month.write.partitionBy("order_month").parquet(f"{feed.root}/orders/{folder}")
    _write_deltas(feed, feed.read(spark, "orders", _ORDERS_SCHEMA, [folder]).filter("is_new"), known, folder)
    commit = spark.createDataFrame([(batch_id, folder)], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").json(feed.commits)


def _write_deltas(feed: OrderFeed, new: DataFrame, known: DataFrame, folder: str) -> None:
    """Store what a batch's new orders add to the daily, the truck-month and the member-day table."""

    spark = new.sparkSession
    member_days.member_day_parts(new).write.parquet(f"{feed.root}/member_days/{folder}")
    ordered = feed.read(spark, "member_days", member_days.PARTS_SCHEMA, [folder]).select(*member_days.MEMBER_DAY)
    ordered_before = known.filter("customer_id is not null").select("customer_id", F.to_date("order_ts").alias("order_date"))
    new_members = (
        ordered.join(ordered_before, list(member_days.MEMBER_DAY), "left_anti")
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("new_members"))
    )
    daily = new.groupBy(F.to_date("order_ts").alias("order_date")).agg(
        F.count_if(F.col("customer_id").isNull()).alias("guest_orders"),
        F.count("customer_id").alias("member_orders"),
        F.sum("order_total").cast("decimal(28,4)").alias("sales"),
    )
    daily = daily.join(new_members, "order_date", "left").na.fill(0, subset=["new_members"])
    daily.write.parquet(f"{feed.root}/daily/{folder}")
    truck_month = new.groupBy("truck_id", F.year("order_ts").alias("year"), F.month("order_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").cast("decimal(28,4)").alias("sales")
    )
    truck_month.write.parquet(f"{feed.root}/truck_month/{folder}")


def run_order_feed(spark: SparkSession, landing_dir: str, feed: OrderFeed, batch_bytes: int = 8 * 1024**3) -> None:
    """Process every file landed so far (trigger availableNow), resuming from the checkpoint.

    A batch takes files of ``batch_bytes`` in all. Each batch looks up the orders merged before it, so their number
    must follow the amount of data, not the number of files it landed in.
    """
    stream = spark.readStream.schema(FEED_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(landing_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_batch(spark, feed, df, bid))
        .option("checkpointLocation", feed.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def clean_orders(spark: SparkSession, feed: OrderFeed) -> DataFrame:
    """The merged order table: one row per order_id with its first landing time."""
    return _first_landed(feed.read(spark, "orders", _ORDERS_SCHEMA)).drop("is_new", "order_month", "batch")


def daily_activity(spark: SparkSession, feed: OrderFeed) -> DataFrame:
    """Daily guest orders, member orders, members and sales: the sums of the per-batch deltas."""
    d = feed.read(spark, "daily", _DAILY_SCHEMA)
    return d.groupBy("order_date").agg(
        F.sum("guest_orders").cast("bigint").alias("guest_orders"),
        F.sum("member_orders").cast("bigint").alias("member_orders"),
        F.sum("new_members").cast("bigint").alias("members"),
        F.sum("sales").cast("decimal(28,4)").alias("sales"),
    )


def member_day_table(spark: SparkSession, feed: OrderFeed) -> DataFrame:
    """What each member did on each day, late orders included."""
    return member_days.merged_days(feed.read(spark, "member_days", member_days.PARTS_SCHEMA).drop("batch"))


def latest_order_date(spark: SparkSession, feed: OrderFeed) -> date | None:
    """The day of the latest order, guests included."""
    return feed.read(spark, "daily", _DAILY_SCHEMA).agg(F.max("order_date")).first()[0]


def truck_month_sales(spark: SparkSession, feed: OrderFeed, trucks: DataFrame) -> DataFrame:
    """Monthly orders and sales per truck from the deltas, with the truck's city (null if unknown)."""
    d = feed.read(spark, "truck_month", _TRUCK_MONTH_SCHEMA)
    agg = d.groupBy("truck_id", "year", "month").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("sales").cast("decimal(28,4)").alias("sales")
    )
    city = F.broadcast(trucks.select("truck_id", "primary_city"))
    return agg.join(city, "truck_id", "left").select(
        "truck_id", F.col("year").cast("int"), F.col("month").cast("int"), "primary_city", "orders", "sales"
    )
