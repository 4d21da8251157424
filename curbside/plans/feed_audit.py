"""Checks of the landed order feed against its lines and the reference tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.plans.sql_common import with_clean
from curbside.sources import storage, tables


def _differs(column: str) -> Column:
    """Whether a group holds different values of a column; null equals only null."""
    some, rows = F.count(column), F.count(F.lit(1))
    return F.coalesce(F.min(column) != F.max(column), F.lit(False)) | ((some > 0) & (some < rows))


def _known(rows: DataFrame, key: str, table: DataFrame, name: str) -> DataFrame:
    """``rows`` with flag ``name``: whether ``key`` is in ``table``, whose keys are unique."""
    keys = table.select(key).distinct().withColumn(name, F.lit(True))
    return rows.join(F.broadcast(keys), key, "left").withColumn(name, F.coalesce(name, F.lit(False)))


def checked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order id of headers or lines, with ``line_total`` and an array of its ``problems``."""
    header = tables.read_table(spark, data_dir, "order_header")
    content = [name for name in tables.ORDER_COLUMNS if name != "order_id"]
    conflict = _differs(content[0])
    for name in content[1:]:
        conflict = conflict | _differs(name)
    orders = header.groupBy("order_id").agg(
        *[F.min_by(name, "loaded_ts").alias(name) for name in content], conflict.alias("conflict")
    )
    orders = _known(orders, "truck_id", tables.read_table(spark, data_dir, "truck"), "truck_known")
    orders = _known(orders, "location_id", tables.read_table(spark, data_dir, "locations"), "location_known")
    # Guests, most of all orders, share the null key and stay out of the join with the members.
    register = tables.members(spark, data_dir).select("customer_id").distinct().withColumn("member_known", F.lit(True))
    named = orders.filter("customer_id is not null").join(register, "customer_id", "left")
    guests = orders.filter("customer_id is null").withColumn("member_known", F.lit(True))
    orders = named.unionByName(guests).withColumn("has_header", F.lit(True))

    lines = _known(tables.lines(spark, data_dir), "menu_item_id", tables.read_table(spark, data_dir, "menu"), "item_known")
    per_order = lines.groupBy("order_id").agg(
        F.sum("price").cast("decimal(38,4)").alias("line_total"), F.min("item_known").alias("items_known")
    )
    problems = {
        "conflicting_copies": F.col("conflict"),
        "no_lines": F.col("items_known").isNull(),
        "no_header": F.col("has_header").isNull(),
        "no_total": F.col("has_header") & F.col("order_total").isNull(),
        "total_above_lines": F.col("order_total") > F.col("line_total"),
        "unknown_member": F.col("has_header") & F.col("member_known").isNull(),
        "unknown_truck": ~F.col("truck_known"),
        "unknown_location": ~F.col("location_known"),
        "unknown_item": ~F.col("items_known"),
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in problems.items()]))
    joined = orders.join(per_order, "order_id", "full")
    return joined.select(*tables.ORDER_COLUMNS, "has_header", "line_total", found.alias("problems"))


def order_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order and problem; orders go to table ``accepted_orders`` or ``quarantined_orders``.

    Each order id of the feed is in exactly one of the two tables, once. Lines
    without an order are reported but belong to neither.
    """
    checked = storage.materialize(checked_orders(spark, data_dir), "checked-orders")
    landed = checked.filter("has_header")
    storage.publish_table(landed.filter(F.size("problems") == 0).select(*tables.ORDER_COLUMNS), "accepted_orders")
    storage.publish_table(landed.filter(F.size("problems") > 0).select(*tables.ORDER_COLUMNS, "problems"), "quarantined_orders")
    return checked.select("order_id", F.explode("problems").alias("problem"), "order_total", "line_total")


ORDER_FEED_AUDIT_SQL = with_clean(
    """
SELECT order_id, problem, order_total, line_total FROM (
  SELECT order_id, order_total, line_total, unnest(list_filter([
    CASE WHEN copies > 1 THEN 'conflicting_copies' END,
    CASE WHEN t.one IS NULL THEN 'no_lines' END,
    CASE WHEN o.one IS NULL THEN 'no_header' END,
    CASE WHEN o.one = 1 AND order_total IS NULL THEN 'no_total' END,
    CASE WHEN order_total > line_total THEN 'total_above_lines' END,
    CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_loyalty) THEN 'unknown_member' END,
    CASE WHEN o.one = 1 AND NOT EXISTS (SELECT 1 FROM truck x WHERE x.truck_id = o.truck_id) THEN 'unknown_truck' END,
    CASE WHEN o.one = 1 AND NOT EXISTS (SELECT 1 FROM locations x WHERE x.location_id = o.location_id)
      THEN 'unknown_location' END,
    CASE WHEN unknown_items > 0 THEN 'unknown_item' END], lambda p: p IS NOT NULL)) AS problem
  FROM (SELECT *, 1 AS one FROM orders) o FULL JOIN totals t USING (order_id) LEFT JOIN copies USING (order_id))
""",
    """
totals AS (SELECT l.order_id, 1 AS one, CAST(sum(price) AS DECIMAL(38,4)) AS line_total,
             count(*) FILTER (m.menu_item_id IS NULL) AS unknown_items
           FROM lines l LEFT JOIN menu m USING (menu_item_id) GROUP BY l.order_id)
""",
    """
copies AS (SELECT order_id, count(*) AS copies
           FROM (SELECT DISTINCT * EXCLUDE (loaded_ts) FROM order_header) GROUP BY order_id)
""",
)
