"""Member churn features and churn measures.

The member feature table holds, per member, behaviour before the held-out
last order (recency, frequency, spend, purchase gaps, locations, relationship
length), demographics, the days from the last history order to the held-out
order and the churn label derived from it. It is the input of the churn
model, the segmentations and the member profiling reports.

Recency is measured from the order that starts the labelled gap and the
relationship length ends at the held-out order, as in the model this library
reproduces; both leak the label and are kept for comparability.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.columns import days_between, safe_div
from curbside.operators.sequence import last_times, with_order_gaps
from curbside.plans.sql_common import with_clean
from curbside.sources import storage, tables

FEATURE_COLUMNS = (
    "recency",
    "frequency",
    "monetary",
    "avg_days_between_purchase",
    "max_days_without_purchase",
    "min_days_without_purchase",
    "num_of_locations_visited",
    "length_of_relationship",
    "relative_purchase_frequency",
    "relative_purchase_monetary",
    "age",
)
NUMERIC_COLUMNS = FEATURE_COLUMNS + ("days_to_next_order",)
TEXT_COLUMNS = ("gender", "marital_status", "city", "children_count")


def churn_features(spark: SparkSession, data_dir: str, country: str | None = "United States", days: int = 14) -> DataFrame:
    """One row per member with at least two orders before the held-out orders.

    Held-out orders are all of a member's orders at its latest ``order_ts``;
    history is every earlier order. The anchor for recency and age is the
    latest history order over all members, taken before the country filter.

    ``length_of_relationship`` and the two relative measures run up to the
    held-out orders, so they hold part of the answer;
    ``churn_features_at_cutoff`` has features without it.
    """
    mo = tables.member_orders(spark, data_dir)
    last = mo.groupBy("customer_id").agg(F.max("order_ts").alias("held_out_ts"))
    hist = mo.join(last, "customer_id").filter(F.col("order_ts") < F.col("held_out_ts"))
    anchor = hist.select(F.max("order_ts")).scalar()
    gaps = with_order_gaps(hist)
    per_member = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("order_total").cast("decimal(28,4)").alias("monetary"),
        F.max("order_ts").alias("last_ts"),
        F.min("order_ts").alias("first_ts"),
        F.max("held_out_ts").alias("held_out_ts"),
        F.count_distinct("location_id").alias("num_of_locations_visited"),
        F.round(F.avg("days_since_prior"), 0).alias("avg_days_between_purchase"),
        F.max("days_since_prior").alias("max_days_without_purchase"),
        F.min("days_since_prior").alias("min_days_without_purchase"),
    ).filter(F.col("frequency") >= 2)
    m = tables.members(spark, data_dir).select(
        "customer_id", "birthday_date", "country", *TEXT_COLUMNS
    )
    j = per_member.join(m, "customer_id").withColumn("_anchor", F.to_date(anchor))
    length = days_between("first_ts", "held_out_ts")
    to_next = days_between("last_ts", "held_out_ts")
    out = j.select(
        "customer_id",
        F.datediff(F.col("_anchor"), F.to_date("last_ts")).cast("int").alias("recency"),
        "frequency",
        "monetary",
        "avg_days_between_purchase",
        F.col("max_days_without_purchase").cast("int").alias("max_days_without_purchase"),
        F.col("min_days_without_purchase").cast("int").alias("min_days_without_purchase"),
        "num_of_locations_visited",
        length.cast("int").alias("length_of_relationship"),
        safe_div("frequency", length).alias("relative_purchase_frequency"),
        safe_div("monetary", length).alias("relative_purchase_monetary"),
        (F.year("_anchor") - F.year("birthday_date")).cast("int").alias("age"),
        *TEXT_COLUMNS,
        to_next.cast("int").alias("days_to_next_order"),
        (to_next > days).cast("int").alias("churned"),
        "country",
    )
    if country is not None:
        out = out.filter(F.col("country") == country)
    return out.drop("country")


def churn_feature_table(
    spark: SparkSession, data_dir: str, country: str | None = "United States", days: int = 14
) -> DataFrame:
    """Build the member feature table and write it (view ``churn_feature_table``)."""
    return storage.publish_table(churn_features(spark, data_dir, country, days), "churn_feature_table")


CHURN_FEATURE_TABLE_SQL = with_clean(
    """
SELECT customer_id,
  CAST(date_diff('day', CAST(last_ts AS DATE), CAST((SELECT max(order_ts) FROM hist) AS DATE)) AS INT) AS recency,
  frequency, CAST(monetary AS DECIMAL(28,4)) AS monetary,
  CAST(round(avg_gap) AS DOUBLE) AS avg_days_between_purchase,
  CAST(max_gap AS INT) AS max_days_without_purchase, CAST(min_gap AS INT) AS min_days_without_purchase,
  num_of_locations_visited,
  CAST(date_diff('day', CAST(first_ts AS DATE), CAST(held_out_ts AS DATE)) AS INT) AS length_of_relationship,
  CASE WHEN date_diff('day', CAST(first_ts AS DATE), CAST(held_out_ts AS DATE)) = 0 THEN NULL
       ELSE frequency / date_diff('day', CAST(first_ts AS DATE), CAST(held_out_ts AS DATE)) END
    AS relative_purchase_frequency,
  CASE WHEN date_diff('day', CAST(first_ts AS DATE), CAST(held_out_ts AS DATE)) = 0 THEN NULL
       ELSE CAST(monetary AS DOUBLE) / date_diff('day', CAST(first_ts AS DATE), CAST(held_out_ts AS DATE)) END
    AS relative_purchase_monetary,
  CAST(year((SELECT max(order_ts) FROM hist)) - year(birthday_date) AS INT) AS age,
  gender, marital_status, city, children_count,
  CAST(date_diff('day', CAST(last_ts AS DATE), CAST(held_out_ts AS DATE)) AS INT) AS days_to_next_order,
  CAST(date_diff('day', CAST(last_ts AS DATE), CAST(held_out_ts AS DATE)) > 14 AS INT) AS churned
FROM per_member JOIN customer_loyalty USING (customer_id)
WHERE frequency >= 2 AND country = 'United States'
""",
    """
last_orders AS (SELECT customer_id, max(order_ts) AS held_out_ts FROM member_orders GROUP BY customer_id)
""",
    """
hist AS (
  SELECT m.*, l.held_out_ts FROM member_orders m JOIN last_orders l USING (customer_id)
  WHERE m.order_ts < l.held_out_ts
)
""",
    """
hist_gaps AS (
  SELECT *, date_diff('day',
      CAST(lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS DATE),
      CAST(order_ts AS DATE)) AS gap
  FROM hist
)
""",
    """
per_member AS (
  SELECT customer_id, count(*) AS frequency, sum(order_total) AS monetary,
    max(order_ts) AS last_ts, min(order_ts) AS first_ts, max(held_out_ts) AS held_out_ts,
    count(DISTINCT location_id) AS num_of_locations_visited,
    avg(gap) AS avg_gap, max(gap) AS max_gap, min(gap) AS min_gap
  FROM hist_gaps GROUP BY customer_id
)
""",
)


#: Midnight at the start of this day is the default time as of which features are known.
CUTOFF = datetime(2022, 10, 1)


def churn_features_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF, country: str = "United States", days: int = 14
) -> DataFrame:
    """Build and write the member feature table as it was known at ``cutoff``.

    History is every order before ``cutoff``; members with fewer than two such
    orders have no row. Later orders affect only ``churned``: 0 if the member
    orders within the ``days`` days from ``cutoff`` on, else 1.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    local = tables.members(spark, data_dir).filter(F.col("country") == country)
    columns = ("customer_id", "truck_id", "location_id", "order_ts", "order_total")
    mo = tables.orders(spark, data_dir, columns).join(local.select("customer_id"), "customer_id", "left_semi")
    mo = storage.materialize(mo, "member-orders")  # read several times below
    hist = mo.filter(F.col("order_ts") < at)
    soon = (F.col("order_ts") >= at) & (F.col("order_ts") < F.lit(cutoff + timedelta(days=days)).cast("timestamp_ntz"))
    back = mo.filter(soon).select("customer_id").distinct().withColumn("churned", F.lit(0))
    per_member = (
        with_order_gaps(hist)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("frequency"),
            F.sum("order_total").cast("decimal(28,4)").alias("monetary"),
            F.min("order_ts").alias("first_ts"),
            F.count_distinct("location_id").alias("num_of_locations_visited"),
            F.count_distinct("truck_id").alias("num_of_trucks_visited"),
            F.round(F.avg("days_since_prior"), 0).alias("avg_days_between_purchase"),
            F.max("days_since_prior").alias("max_days_without_purchase"),
            F.min("days_since_prior").alias("min_days_without_purchase"),
        )
        .filter(F.col("frequency") >= 2)
    )
    length = F.datediff(at, F.to_date("first_ts"))
    last = [F.get("last_times", F.lit(i)) for i in range(3)]
    rows = per_member.join(last_times(hist, 3), "customer_id").join(local, "customer_id").join(back, "customer_id", "left")
    features = rows.select(
        "customer_id",
        F.datediff(at, F.to_date(last[0])).alias("recency"),
        "frequency",
        "monetary",
        "avg_days_between_purchase",
        "max_days_without_purchase",
        "min_days_without_purchase",
        "num_of_locations_visited",
        length.alias("length_of_relationship"),
        safe_div("frequency", length).alias("relative_purchase_frequency"),
        safe_div("monetary", length).alias("relative_purchase_monetary"),
        (F.lit(cutoff.year) - F.year("birthday_date")).alias("age"),
        *TEXT_COLUMNS,
        "num_of_trucks_visited",
        last[0].alias("last_order_ts"),
        last[1].alias("second_last_order_ts"),
        last[2].alias("third_last_order_ts"),
        F.coalesce("churned", F.lit(1)).alias("churned"),
    )
    return storage.publish_table(features, "churn_features_at_cutoff")


CHURN_FEATURES_AT_CUTOFF_SQL = with_clean(
    """
SELECT customer_id, CAST(date_diff('day', CAST(times[1] AS DATE), DATE '2022-10-01') AS INT) AS recency,
  frequency, monetary, avg_days_between_purchase, max_days_without_purchase, min_days_without_purchase,
  num_of_locations_visited, length_of_relationship,
  frequency / nullif(length_of_relationship, 0) AS relative_purchase_frequency,
  CAST(monetary AS DOUBLE) / nullif(length_of_relationship, 0) AS relative_purchase_monetary,
  CAST(2022 - year(birthday_date) AS INT) AS age, gender, marital_status, city, children_count, num_of_trucks_visited,
  times[1] AS last_order_ts, times[2] AS second_last_order_ts, times[3] AS third_last_order_ts,
  CAST(customer_id NOT IN (SELECT customer_id FROM member_orders
    WHERE order_ts >= TIMESTAMP '2022-10-01' AND order_ts < TIMESTAMP '2022-10-15') AS INT) AS churned
FROM (
  SELECT customer_id, count(*) AS frequency, CAST(sum(order_total) AS DECIMAL(28,4)) AS monetary,
    CAST(round(avg(gap)) AS DOUBLE) AS avg_days_between_purchase, CAST(max(gap) AS INT) AS max_days_without_purchase,
    CAST(min(gap) AS INT) AS min_days_without_purchase, count(DISTINCT location_id) AS num_of_locations_visited,
    CAST(date_diff('day', CAST(min(order_ts) AS DATE), DATE '2022-10-01') AS INT) AS length_of_relationship,
    count(DISTINCT truck_id) AS num_of_trucks_visited, list(order_ts ORDER BY order_ts DESC) AS times
  FROM (SELECT *, date_diff('day', CAST(lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS DATE),
          CAST(order_ts AS DATE)) AS gap
        FROM member_orders WHERE order_ts < TIMESTAMP '2022-10-01')
  GROUP BY customer_id HAVING count(*) >= 2)
JOIN customer_loyalty USING (customer_id) WHERE country = 'United States'
"""
)
