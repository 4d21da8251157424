"""The member file for marketing: churn features and demographics beside what each member likes and is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.plans import churn, members
from curbside.plans.churn import CHURN_FEATURE_TABLE_SQL
from curbside.plans.sql_common import with_clean
from curbside.sources import storage, tables


def marketing_member_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member of the churn feature table, written as a table and as CSV with a header.

    Favourites and profit cover the same orders as the features: all but the member's last ones, which are held out.
    """
    features = churn.churn_feature_table(spark, data_dir).drop("days_to_next_order", "churned")
    orders = tables.orders(spark, data_dir).join(features.select("customer_id"), "customer_id", "left_semi")
    last = orders.groupBy("customer_id").agg(F.max("order_ts").alias("held_out_ts"))
    history = orders.join(last, "customer_id").filter("order_ts < held_out_ts").select("order_id", "customer_id", "order_ts")
    menu = tables.dimension(spark, data_dir, "menu")
    lines = tables.lines(spark, data_dir).join(history, "order_id").join(menu, "menu_item_id")
    likes = members.favourite_values(lines, history).join(members.favourite_items(lines), "customer_id", "left")
    margin = F.when(F.col("monetary") != 0, F.round(F.col("profit") / F.col("monetary") * 100, 0))
    rows = features.join(likes, "customer_id").join(members.spend_and_profit(lines), "customer_id", "left")
    file = rows.select(
        *features.columns,
        F.col("favourite_items").alias("frequent_menu_items"),
        F.col("favourite_menu_type").alias("frequent_menu_type"),
        F.col("favourite_brand").alias("frequent_truck_brand"),
        F.col("favourite_daypart").alias("preferred_time_of_day"),
        "profit",
        margin.cast("double").alias("profit_margin_pct"),
    )
    stored = storage.publish_table(file, "marketing_member_file")
    storage.write_csv(stored, "marketing_member_file")
    return stored


_HISTORY_SQL = """
history AS (
  SELECT * FROM (SELECT *, max(order_ts) OVER (PARTITION BY customer_id) AS held_out_ts FROM member_orders)
  WHERE order_ts < held_out_ts
)
"""

_HISTORY_LINES_SQL = """
history_lines AS (
  SELECT o.customer_id, l.quantity, m.* FROM lines l JOIN history o USING (order_id) JOIN menu m USING (menu_item_id)
)
"""

MARKETING_MEMBER_FILE_SQL = with_clean(
    f"""
SELECT f.* EXCLUDE (days_to_next_order, churned), i.names AS frequent_menu_items, t.v AS frequent_menu_type,
  b.v AS frequent_truck_brand, d.v AS preferred_time_of_day, p.profit,
  CAST(round(CAST(p.profit AS DOUBLE) / nullif(CAST(f.monetary AS DOUBLE), 0) * 100) AS DOUBLE) AS profit_margin_pct
FROM ({CHURN_FEATURE_TABLE_SQL}) f
LEFT JOIN (SELECT customer_id, string_agg(menu_item_name, ', ' ORDER BY rn) AS names
  FROM (SELECT customer_id, menu_item_name,
          row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, menu_item_name, menu_item_id) AS rn
        FROM history_lines GROUP BY customer_id, menu_item_id, menu_item_name)
  WHERE rn <= 3 GROUP BY customer_id) i USING (customer_id)
LEFT JOIN (SELECT customer_id, arg_min(v, (-c, v)) AS v
  FROM (SELECT customer_id, menu_type AS v, count(*) AS c FROM history_lines GROUP BY ALL) GROUP BY 1) t USING (customer_id)
LEFT JOIN (SELECT customer_id, arg_min(v, (-c, v)) AS v
  FROM (SELECT customer_id, truck_brand_name AS v, count(*) AS c FROM history_lines GROUP BY ALL) GROUP BY 1) b
  USING (customer_id)
LEFT JOIN (SELECT customer_id, arg_min(v, (-c, v)) AS v
  FROM (SELECT customer_id, {members._DAYPART_SQL} AS v, count(*) AS c FROM history GROUP BY ALL) GROUP BY 1) d
  USING (customer_id)
LEFT JOIN (SELECT customer_id, CAST(sum((sale_price_usd - cost_of_goods_usd) * quantity) AS DECIMAL(38,4)) AS profit
  FROM history_lines GROUP BY 1) p USING (customer_id)
""",
    _HISTORY_SQL,
    _HISTORY_LINES_SQL,
)
