"""Member-level behaviour: order rollups, favourites, profit, tenure, RFM and churn flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.columns import daypart, days_between, months_between_calendar
from curbside.operators.quantiles import exact_quantiles, quantile_values
from curbside.operators.sequence import last_by_order, with_order_gaps, with_running_features
from curbside.plans.sql_common import MEMBER_ORDER_GAPS_SQL, with_clean
from curbside.sources import tables


def _member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of member orders joined to their order's member and menu attributes.

    Lines of items missing from the menu are dropped (inner join to the fixed
    menu table, broadcast).
    """
    mo = tables.member_orders(spark, data_dir).select("order_id", "customer_id", "order_ts")
    menu = tables.dimension(spark, data_dir, "menu")
    return tables.lines(spark, data_dir).join(mo, "order_id").join(menu, "menu_item_id")


def member_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member order with lines: line count, total quantity and total unit price."""
    per_order = tables.lines(spark, data_dir).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("unit_price").cast("decimal(28,4)").alias("total_unit_price"),
    )
    mo = tables.member_orders(spark, data_dir)
    return mo.join(per_order, "order_id").select(
        "order_id",
        "customer_id",
        "order_ts",
        "truck_id",
        "location_id",
        "order_total",
        "line_count",
        "total_quantity",
        "total_unit_price",
    )


MEMBER_ORDERS_TABLE_SQL = with_clean(
    """
SELECT o.order_id, o.customer_id, o.order_ts, o.truck_id, o.location_id, o.order_total,
  count(*) AS line_count, CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
  CAST(sum(l.unit_price) AS DECIMAL(28,4)) AS total_unit_price
FROM member_orders o JOIN lines l USING (order_id)
GROUP BY ALL
"""
)


def member_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's last order (greatest order_ts, then order_id): its id, time, location and truck."""
    mo = tables.member_orders(spark, data_dir)
    last = last_by_order(mo, "customer_id", ["order_id", "order_ts", "location_id", "truck_id"])
    return last.select(
        "customer_id",
        F.col("order_id").alias("last_order_id"),
        F.col("order_ts").alias("last_order_ts"),
        F.col("location_id").alias("last_location_id"),
        F.col("truck_id").alias("last_truck_id"),
    )


MEMBER_LAST_TOUCH_SQL = with_clean(
    """
SELECT customer_id, order_id AS last_order_id, order_ts AS last_order_ts,
  location_id AS last_location_id, truck_id AS last_truck_id
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_ts DESC, order_id DESC) AS rn
      FROM member_orders)
WHERE rn = 1
"""
)


def member_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: orders with a known total, their mean and sample standard deviation."""
    mo = tables.member_orders(spark, data_dir).filter(F.col("order_total").isNotNull())
    v = F.col("order_total").cast("double")
    return mo.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(v).alias("mean_order_value"),
        F.stddev_samp(v).alias("std_order_value"),
    )


MEMBER_SPEND_STATS_SQL = with_clean(
    """
SELECT customer_id, count(*) AS orders, avg(CAST(order_total AS DOUBLE)) AS mean_order_value,
  stddev_samp(CAST(order_total AS DOUBLE)) AS std_order_value
FROM member_orders WHERE order_total IS NOT NULL GROUP BY customer_id
"""
)


def member_tenure_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure since the first order, orders in the latest month, mean orders per active month of year."""
    mo = tables.member_orders(spark, data_dir)
    anchor = mo.select(F.max("order_ts")).scalar()
    a = mo.withColumn("_a", anchor)
    in_last_month = (F.year("order_ts") == F.year("_a")) & (F.month("order_ts") == F.month("_a"))
    per = a.groupBy("customer_id").agg(
        F.min("order_ts").alias("first_ts"),
        F.max("_a").alias("_a"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(in_last_month).alias("orders_last_month"),
        F.count_distinct(F.month("order_ts")).alias("active_months"),
    )
    return per.select(
        "customer_id",
        days_between("first_ts", "_a").cast("int").alias("tenure_days"),
        months_between_calendar("first_ts", "_a").cast("int").alias("tenure_months"),
        F.col("orders_last_month").cast("bigint").alias("orders_last_month"),
        (F.col("orders") / F.col("active_months")).alias("mean_orders_per_month"),
    )


MEMBER_TENURE_ACTIVITY_SQL = with_clean(
    """
SELECT customer_id,
  CAST(date_diff('day', CAST(min(order_ts) AS DATE), CAST((SELECT max(order_ts) FROM member_orders) AS DATE)) AS INT)
    AS tenure_days,
  CAST(12 * (year((SELECT max(order_ts) FROM member_orders)) - year(min(order_ts)))
       + month((SELECT max(order_ts) FROM member_orders)) - month(min(order_ts)) AS INT) AS tenure_months,
  CAST(count(*) FILTER (WHERE year(order_ts) = year((SELECT max(order_ts) FROM member_orders))
       AND month(order_ts) = month((SELECT max(order_ts) FROM member_orders))) AS BIGINT) AS orders_last_month,
  count(*) / count(DISTINCT month(order_ts)) AS mean_orders_per_month
FROM member_orders GROUP BY customer_id
"""
)


def member_favourite_items(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each member's ``n`` most frequently bought items (by line count), joined by ', '."""
    return favourite_items(_member_lines(spark, data_dir), n)


def favourite_items(lines: DataFrame, n: int = 3) -> DataFrame:
    """``favourite_items`` per member, from lines with their member and menu attributes.

    Ties go to the smaller item name (binary order), then item id. The window
    runs over the member x item counts, at most one row per menu item per
    member.
    """
    counts = lines.groupBy("customer_id", "menu_item_id", "menu_item_name").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    w = Window.partitionBy("customer_id").orderBy(F.desc("cnt"), F.asc("menu_item_name"), F.asc("menu_item_id"))
    top = counts.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)
    agg = top.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("rn", "menu_item_name"))).alias("s"))
    return agg.select("customer_id", F.array_join(F.transform("s", lambda x: x["menu_item_name"]), ", ").alias(
        "favourite_items"
    ))


MEMBER_FAVOURITE_ITEMS_SQL = with_clean(
    """
SELECT customer_id, string_agg(menu_item_name, ', ' ORDER BY rn) AS favourite_items
FROM (
  SELECT customer_id, menu_item_name,
    row_number() OVER (PARTITION BY customer_id ORDER BY cnt DESC, menu_item_name, menu_item_id) AS rn
  FROM (SELECT o.customer_id, l.menu_item_id, m.menu_item_name, count(*) AS cnt
        FROM lines l JOIN member_orders o USING (order_id) JOIN menu m USING (menu_item_id)
        GROUP BY ALL)
) WHERE rn <= 3
GROUP BY customer_id
"""
)


def _mode(df: DataFrame, key: str, value: str, weight: str | None = None) -> DataFrame:
    """Most frequent ``value`` per ``key``; ties to the smallest value."""
    if weight is None:
        counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    else:
        counts = df.groupBy(key, value).agg(F.sum(weight).alias("_c"))
    best = counts.groupBy(key).agg(F.min_by(F.col(value), F.struct(-F.col("_c"), F.col(value))).alias(value))
    return best


def member_favourite_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's most frequent truck brand and menu type (by lines) and daypart (by orders)."""
    return favourite_values(_member_lines(spark, data_dir), tables.member_orders(spark, data_dir))


def favourite_values(ml: DataFrame, orders: DataFrame) -> DataFrame:
    """Favourite brand, menu type and daypart per member of ``orders``; ``ml`` are their lines with menu attributes."""
    brand = _mode(ml, "customer_id", "truck_brand_name").withColumnRenamed("truck_brand_name", "favourite_brand")
    mtype = _mode(ml, "customer_id", "menu_type").withColumnRenamed("menu_type", "favourite_menu_type")
    part = _mode(orders.withColumn("favourite_daypart", daypart("order_ts")), "customer_id", "favourite_daypart")
    return part.join(brand, "customer_id", "left").join(mtype, "customer_id", "left").select(
        "customer_id", "favourite_brand", "favourite_menu_type", "favourite_daypart"
    )


_DAYPART_SQL = """CASE WHEN hour(order_ts) BETWEEN 5 AND 11 THEN 'Morning'
  WHEN hour(order_ts) BETWEEN 12 AND 16 THEN 'Afternoon'
  WHEN hour(order_ts) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END"""

MEMBER_FAVOURITE_VALUES_SQL = with_clean(
    f"""
SELECT d.customer_id, b.v AS favourite_brand, t.v AS favourite_menu_type, d.v AS favourite_daypart
FROM (SELECT customer_id, arg_min(v, (-c, v)) AS v FROM
        (SELECT customer_id, {_DAYPART_SQL} AS v, count(*) AS c FROM member_orders GROUP BY ALL) GROUP BY 1) d
LEFT JOIN (SELECT customer_id, arg_min(v, (-c, v)) AS v FROM
        (SELECT o.customer_id, m.truck_brand_name AS v, count(*) AS c
         FROM lines l JOIN member_orders o USING (order_id) JOIN menu m USING (menu_item_id) GROUP BY ALL)
      GROUP BY 1) b USING (customer_id)
LEFT JOIN (SELECT customer_id, arg_min(v, (-c, v)) AS v FROM
        (SELECT o.customer_id, m.menu_type AS v, count(*) AS c
         FROM lines l JOIN member_orders o USING (order_id) JOIN menu m USING (menu_item_id) GROUP BY ALL)
      GROUP BY 1) t USING (customer_id)
"""
)

# Item categories as columns of the category mix, in output order.
ITEM_CATEGORIES = ("Beverage", "Dessert", "Main", "Snack")


def member_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's spend per item category, one column per category (0 when none)."""
    ml = _member_lines(spark, data_dir)
    aggs = [
        F.coalesce(F.sum(F.when(F.col("item_category") == c, F.col("price"))), F.lit(0))
        .cast("decimal(28,4)")
        .alias(c.lower())
        for c in ITEM_CATEGORIES
    ]
    return ml.groupBy("customer_id").agg(*aggs)


MEMBER_CATEGORY_MIX_SQL = with_clean(
    "SELECT o.customer_id, "
    + ", ".join(
        f"CAST(coalesce(sum(l.price) FILTER (WHERE m.item_category = '{c}'), 0) AS DECIMAL(28,4)) AS {c.lower()}"
        for c in ITEM_CATEGORIES
    )
    + " FROM lines l JOIN member_orders o USING (order_id) JOIN menu m USING (menu_item_id) GROUP BY 1"
)


def member_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's spend and gross profit at today's menu prices."""
    return spend_and_profit(_member_lines(spark, data_dir))


def spend_and_profit(lines: DataFrame) -> DataFrame:
    """``spend`` and ``profit`` per member, from lines with their member and menu attributes."""
    unit_profit = F.col("sale_price_usd") - F.col("cost_of_goods_usd")
    return lines.groupBy("customer_id").agg(
        F.sum("price").cast("decimal(28,4)").alias("spend"),
        F.sum(unit_profit * F.col("quantity")).cast("decimal(38,4)").alias("profit"),
    )


MEMBER_PROFIT_SQL = with_clean(
    """
SELECT o.customer_id, CAST(sum(l.price) AS DECIMAL(28,4)) AS spend,
  CAST(sum((m.sale_price_usd - m.cost_of_goods_usd) * l.quantity) AS DECIMAL(38,4)) AS profit
FROM lines l JOIN member_orders o USING (order_id) JOIN menu m USING (menu_item_id) GROUP BY 1
"""
)


def member_name_search(spark: SparkSession, data_dir: str, term: str = "an") -> DataFrame:
    """Members whose first or last name matches ``term`` as a regex, or whose full name contains it.

    Both sides are lower-cased; null names never match.
    """
    m = tables.members(spark, data_dir)
    t = term.lower()
    full = F.lower(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))
    cond = (
        F.coalesce(F.lower("first_name").rlike(t), F.lit(False))
        | F.coalesce(F.lower("last_name").rlike(t), F.lit(False))
        | F.coalesce(full.contains(t), F.lit(False))
    )
    return m.filter(cond).select("customer_id", "first_name", "last_name", "city", "country")


MEMBER_NAME_SEARCH_SQL = """
SELECT customer_id, first_name, last_name, city, country FROM customer_loyalty
WHERE coalesce(regexp_matches(lower(first_name), 'an'), false)
   OR coalesce(regexp_matches(lower(last_name), 'an'), false)
   OR coalesce(contains(lower(first_name || ' ' || last_name), 'an'), false)
"""

# RFM segment names, first match wins: class 111, 155, 555, 455, then M=5, F=5.
RFM_NAMES = (("111", "Lost Cheap"), ("155", "Lost"), ("555", "Best"), ("455", "Almost Lost"))


def _score(value, cuts: list, reverse: bool):
    v = F.col(value)
    scores = [5, 4, 3, 2] if reverse else [1, 2, 3, 4]
    expr = None
    for cut, s in zip(cuts, scores):
        cond = v <= cut
        expr = F.when(cond, s) if expr is None else expr.when(cond, s)
    return expr.otherwise(1 if reverse else 5).cast("int")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score members 1-5 on recency, frequency and spend against quintile cuts and name the segment."""
    mo = tables.member_orders(spark, data_dir)
    latest = mo.select(F.max(F.to_date("order_ts"))).scalar()
    rfm = mo.groupBy("customer_id").agg(
        F.datediff(latest, F.max(F.to_date("order_ts"))).cast("int").alias("recency"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("order_total"), F.lit(0)).cast("decimal(28,4)").alias("monetary"),
    )
    probs = [0.2, 0.4, 0.6, 0.8]
    long = rfm.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v"))
                    for c in ("recency", "frequency", "monetary")
                ]
            )
        ).alias("x")
    ).select("x.*")
    q = exact_quantiles(long, "v", probs, ["measure"]).collect()
    cut = {(r.measure, r.probability): r.quantile for r in q}
    cuts = {f"{m}_{i}": F.lit(cut.get((m, float(p)))) for m in ("recency", "frequency", "monetary")
            for i, p in enumerate(probs)}
    r = _score("recency", [cuts[f"recency_{i}"] for i in range(4)], True)
    f = _score("frequency", [cuts[f"frequency_{i}"] for i in range(4)], False)
    m = _score("monetary", [cuts[f"monetary_{i}"] for i in range(4)], False)
    scored = rfm.select("customer_id", "recency", "frequency", "monetary", r.alias("r_score"),
                           f.alias("f_score"), m.alias("m_score"))
    cls = F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    seg = None
    for code, name in RFM_NAMES:
        seg = F.when(cls == code, name) if seg is None else seg.when(cls == code, name)
    seg = seg.when(F.col("m_score") == 5, "Big Spenders").when(F.col("f_score") == 5, "Loyal").otherwise("Others")
    return scored.select("*", cls.alias("rfm_class"), seg.alias("segment"))


def _sql_score(v: str, reverse: bool) -> str:
    scores = [5, 4, 3, 2, 1] if reverse else [1, 2, 3, 4, 5]
    parts = " ".join(f"WHEN {v} <= c.{v}_{i} THEN {scores[i]}" for i in range(4))
    return f"CAST(CASE {parts} ELSE {scores[4]} END AS INT)"


RFM_SEGMENTS_SQL = with_clean(
    f"""
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
  CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_class,
  CASE WHEN r_score = 1 AND f_score = 1 AND m_score = 1 THEN 'Lost Cheap'
       WHEN r_score = 1 AND f_score = 5 AND m_score = 5 THEN 'Lost'
       WHEN r_score = 5 AND f_score = 5 AND m_score = 5 THEN 'Best'
       WHEN r_score = 4 AND f_score = 5 AND m_score = 5 THEN 'Almost Lost'
       WHEN m_score = 5 THEN 'Big Spenders' WHEN f_score = 5 THEN 'Loyal' ELSE 'Others' END AS segment
FROM (
  SELECT r.*, {_sql_score('recency', True)} AS r_score, {_sql_score('frequency', False)} AS f_score,
    {_sql_score('monetary', False)} AS m_score
  FROM rfm r, cuts c
)
""",
    """
rfm AS (
  SELECT customer_id,
    CAST(date_diff('day', max(CAST(order_ts AS DATE)),
         (SELECT max(CAST(order_ts AS DATE)) FROM member_orders)) AS INT) AS recency,
    count(*) AS frequency, CAST(coalesce(sum(order_total), 0) AS DECIMAL(28,4)) AS monetary
  FROM member_orders GROUP BY customer_id
)
""",
    """
cuts AS (
  SELECT quantile_cont(recency, 0.2) AS recency_0, quantile_cont(recency, 0.4) AS recency_1,
    quantile_cont(recency, 0.6) AS recency_2, quantile_cont(recency, 0.8) AS recency_3,
    quantile_cont(frequency, 0.2) AS frequency_0, quantile_cont(frequency, 0.4) AS frequency_1,
    quantile_cont(frequency, 0.6) AS frequency_2, quantile_cont(frequency, 0.8) AS frequency_3,
    quantile_cont(CAST(monetary AS DOUBLE), 0.2) AS monetary_0, quantile_cont(CAST(monetary AS DOUBLE), 0.4) AS monetary_1,
    quantile_cont(CAST(monetary AS DOUBLE), 0.6) AS monetary_2, quantile_cont(CAST(monetary AS DOUBLE), 0.8) AS monetary_3
  FROM rfm
)
""",
)


def top_spender_days(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Members at or above the ``q`` quantile of lifetime spend; their daily orders, mean and total."""
    mo = tables.member_orders(spark, data_dir)
    spend = mo.groupBy("customer_id").agg(F.sum("order_total").cast("double").alias("spend"))
    (threshold,) = quantile_values(spend, "spend", [q])
    top = spend.filter(F.col("spend") >= F.lit(threshold)).select("customer_id")
    days = mo.join(top, "customer_id", "left_semi").groupBy(F.to_date("order_ts").alias("order_date"))
    return days.agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("order_total").cast("double")).alias("mean_order_total"),
        F.sum("order_total").cast("decimal(28,4)").alias("total_order_total"),
    )


TOP_SPENDER_DAYS_SQL = with_clean(
    """
SELECT CAST(order_ts AS DATE) AS order_date, count(*) AS orders,
  avg(CAST(order_total AS DOUBLE)) AS mean_order_total, CAST(sum(order_total) AS DECIMAL(28,4)) AS total_order_total
FROM member_orders
WHERE customer_id IN (
  SELECT customer_id FROM spend WHERE s >= (SELECT quantile_cont(s, 0.8) FROM spend))
GROUP BY 1
""",
    "spend AS (SELECT customer_id, CAST(sum(order_total) AS DOUBLE) AS s FROM member_orders GROUP BY 1)",
)


def inactivity_churn_members(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Members whose last order date is strictly before the latest order date minus ``days``."""
    o = tables.orders(spark, data_dir)
    latest = o.select(F.max(F.to_date("order_ts"))).scalar()
    mo = tables.member_orders(spark, data_dir, o)
    last = mo.groupBy("customer_id").agg(F.max(F.to_date("order_ts")).alias("last_order_date"))
    return last.select(
        "customer_id",
        "last_order_date",
        (F.col("last_order_date") < F.date_sub(latest, days)).cast("int").alias("churned"),
    )


INACTIVITY_CHURN_MEMBERS_SQL = with_clean(
    """
SELECT customer_id, max(CAST(order_ts AS DATE)) AS last_order_date,
  CAST(max(CAST(order_ts AS DATE)) < (SELECT max(CAST(order_ts AS DATE)) FROM orders) - INTERVAL 14 DAY AS INT)
    AS churned
FROM member_orders GROUP BY customer_id
"""
)


def order_running_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member order: sequence number, gap and running spend and gap measures."""
    mo = tables.member_orders(spark, data_dir).select("order_id", "customer_id", "order_ts", "order_total")
    return with_running_features(mo).drop("order_total")


ORDER_RUNNING_FEATURES_SQL = with_clean(
    """
SELECT order_id, customer_id, order_ts, order_seq, gap,
  CAST(sum(order_total) OVER r AS DECIMAL(28,4)) AS cumulative_spend,
  CAST(round(avg(gap) OVER r) AS DOUBLE) AS running_mean_gap,
  CAST(max(gap) OVER r AS INT) AS running_max_gap, CAST(min(gap) OVER r AS INT) AS running_min_gap
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS INT) AS order_seq,
    CAST(coalesce(date_diff('day',
      CAST(lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS DATE),
      CAST(order_ts AS DATE)), 0) AS INT) AS gap
  FROM member_orders)
WINDOW r AS (PARTITION BY customer_id ORDER BY order_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
)


def next_purchase_class_expr(days_col: str = "days_to_next"):
    d = F.col(days_col)
    return F.when(d <= 5, 3).when(d <= 12, 2).when(d <= 23, 1).otherwise(0).cast("int")


def order_next_purchase_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label member orders by days to the member's next order: four classes and a 12-day binary form."""
    mo = tables.member_orders(spark, data_dir).select("order_id", "customer_id", "order_ts")
    g = with_order_gaps(mo).filter(F.col("days_to_next").isNotNull())
    return g.select(
        "order_id",
        "customer_id",
        "days_to_next",
        next_purchase_class_expr().alias("next_purchase_class"),
        (F.col("days_to_next") <= 12).cast("int").alias("soon"),
    )


ORDER_NEXT_PURCHASE_CLASS_SQL = with_clean(
    """
SELECT order_id, customer_id, CAST(days_to_next AS INT) AS days_to_next,
  CAST(CASE WHEN days_to_next <= 5 THEN 3 WHEN days_to_next <= 12 THEN 2 WHEN days_to_next <= 23 THEN 1 ELSE 0 END
       AS INT) AS next_purchase_class,
  CAST(days_to_next <= 12 AS INT) AS soon
FROM member_gaps WHERE days_to_next IS NOT NULL
""",
    MEMBER_ORDER_GAPS_SQL,
)


def member_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by month of first order: how many order, and what they spend, in each month after it.

    Every cohort has a row for each month up to the latest one with member orders, also where nobody ordered.
    """
    mo = tables.member_orders(spark, data_dir, tables.orders(spark, data_dir, ["customer_id", "order_ts", "order_total"]))
    # One row per member and month, so the window below stays small for the busiest member.
    monthly = mo.groupBy("customer_id", F.trunc("order_ts", "month").alias("month")).agg(F.sum("order_total").alias("sales"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", months_between_calendar("cohort_month", "month").alias("month_number"))
        .agg(F.count(F.lit(1)).alias("active_members"), F.sum("sales").alias("sales"), F.max("month").alias("month"))
    )
    latest = cells.select(F.max("month")).scalar()
    cohorts = cells.filter("month_number = 0").select("cohort_month", F.col("active_members").alias("cohort_members"))
    cohorts = cohorts.withColumn("latest", latest)
    every = F.sequence(F.lit(0), months_between_calendar("cohort_month", "latest"))
    grid = cohorts.select("cohort_month", "cohort_members", F.explode(every).alias("month_number"))
    active = F.coalesce("active_members", F.lit(0))
    return grid.join(cells.drop("month"), ["cohort_month", "month_number"], "left").select(
        "cohort_month",
        "month_number",
        "cohort_members",
        active.alias("active_members"),
        (active / F.col("cohort_members") * 100).alias("retention_pct"),
        F.coalesce("sales", F.lit(0)).cast("decimal(38,4)").alias("sales"),
    )


MEMBER_RETENTION_COHORTS_SQL = with_clean(
    """
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, month) AS INT) AS month_number, cohort_members,
  count(DISTINCT o.customer_id) AS active_members,
  count(DISTINCT o.customer_id) * 100.0 / cohort_members AS retention_pct,
  CAST(coalesce(sum(o.order_total), 0) AS DECIMAL(38,4)) AS sales
FROM (SELECT cohort_month, count(*) AS cohort_members FROM firsts GROUP BY 1) c
JOIN (SELECT CAST(unnest(generate_series(min(cohort_month), (SELECT max(order_ts) FROM member_orders), INTERVAL 1 MONTH))
        AS DATE) AS month FROM firsts) m ON month >= c.cohort_month
LEFT JOIN (SELECT * FROM member_orders JOIN firsts USING (customer_id)) o
  ON o.cohort_month = c.cohort_month AND CAST(date_trunc('month', o.order_ts) AS DATE) = month
GROUP BY c.cohort_month, month, cohort_members
""",
    """
firsts AS (SELECT customer_id, CAST(date_trunc('month', min(order_ts)) AS DATE) AS cohort_month
           FROM member_orders GROUP BY customer_id)
""",
)
