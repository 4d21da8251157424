"""Churn and business measures over member orders: windows, monthly and yearly reports, NPS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.columns import AGE_BINS, GAP_BANDS, pct_change, right_closed_bin
from curbside.operators.quantiles import exact_quantiles
from curbside.operators.sequence import with_order_gaps
from curbside.plans import churn
from curbside.plans.sql_common import MEMBER_ORDER_GAPS_SQL, with_clean
from curbside.sources import storage, tables


def _sales():
    return F.sum("order_total").cast("decimal(28,4)")


def country_window_churn(spark: SparkSession, data_dir: str, outer: int = 44, inner: int = 14) -> DataFrame:
    """Per truck country: members seen in the last ``outer`` days who were not seen in the last ``inner``."""
    truck = tables.dimension(spark, data_dir, "truck").select("truck_id", "country")
    o = tables.orders(spark, data_dir).join(truck, "truck_id").withColumn("d", F.to_date("order_ts"))
    latest = o.groupBy("country").agg(F.max("d").alias("latest"))
    j = o.join(F.broadcast(latest), "country")
    per = j.groupBy("country").agg(
        F.count_distinct(F.when(F.col("d") > F.date_sub("latest", outer), F.col("customer_id"))).alias("count_before"),
        F.count_distinct(F.when(F.col("d") > F.date_sub("latest", inner), F.col("customer_id"))).alias("count_after"),
    )
    return per.withColumn(
        "churn_rate",
        F.when(
            F.col("count_before") > 0,
            (F.col("count_before") - F.col("count_after")) / F.col("count_before") * 100.0,
        ),
    )


COUNTRY_WINDOW_CHURN_SQL = with_clean(
    """
SELECT country, count_before, count_after,
  CASE WHEN count_before > 0 THEN (count_before - count_after) * 100.0 / count_before END AS churn_rate
FROM (
  SELECT t.country,
    count(DISTINCT o.customer_id) FILTER (WHERE CAST(o.order_ts AS DATE) > l.latest - INTERVAL 44 DAY) AS count_before,
    count(DISTINCT o.customer_id) FILTER (WHERE CAST(o.order_ts AS DATE) > l.latest - INTERVAL 14 DAY) AS count_after
  FROM orders o JOIN truck t USING (truck_id)
  JOIN (SELECT t2.country, max(CAST(o2.order_ts AS DATE)) AS latest FROM orders o2 JOIN truck t2 USING (truck_id)
        GROUP BY 1) l ON l.country = t.country
  GROUP BY 1
)
"""
)


def member_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member orders with ``days_to_next``, the calendar days to the member's next order."""
    mo = tables.member_orders(spark, data_dir)
    return with_order_gaps(mo).drop("days_since_prior")


def monthly_churn_report(spark: SparkSession, data_dir: str, days: int = 9) -> DataFrame:
    """Monthly churn rate, sales and members over member orders that have a next order."""
    gaps = member_order_gaps(spark, data_dir).filter(F.col("days_to_next").isNotNull())
    monthly = gaps.groupBy(F.year("order_ts").alias("year"), F.month("order_ts").alias("month")).agg(
        F.avg((F.col("days_to_next") > days).cast("double")).alias("churn_rate"),
        _sales().alias("sales"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    w = Window.orderBy("year", "month")
    return monthly.select(
        "*",
        pct_change("churn_rate", F.lag("churn_rate").over(w)).alias("change_in_churn_rate"),
        pct_change("sales", F.lag("sales").over(w)).alias("change_in_sales"),
    )


def monthly_churn_to_sales(spark: SparkSession, data_dir: str, days: int = 9) -> DataFrame:
    """Write the member-order gap table, then export the monthly churn and sales report as CSV."""
    storage.save_table(member_order_gaps(spark, data_dir), "member_order_gaps")
    report = storage.save_table(monthly_churn_report(spark, data_dir, days), "monthly_churn_to_sales")
    storage.write_csv(report, "monthly_churn_to_sales")
    return report


MONTHLY_CHURN_TO_SALES_SQL = with_clean(
    """
SELECT *,
  CASE WHEN lag(churn_rate) OVER w <> 0 THEN (churn_rate - lag(churn_rate) OVER w) / lag(churn_rate) OVER w * 100 END
    AS change_in_churn_rate,
  CASE WHEN lag(sales) OVER w <> 0
       THEN (CAST(sales AS DOUBLE) - CAST(lag(sales) OVER w AS DOUBLE)) / CAST(lag(sales) OVER w AS DOUBLE) * 100 END
    AS change_in_sales
FROM (
  SELECT CAST(year(order_ts) AS INT) AS year, CAST(month(order_ts) AS INT) AS month,
    avg(CAST(days_to_next > 9 AS DOUBLE)) AS churn_rate, CAST(sum(order_total) AS DECIMAL(28,4)) AS sales,
    count(DISTINCT customer_id) AS unique_customers
  FROM member_gaps WHERE days_to_next IS NOT NULL GROUP BY 1, 2
)
WINDOW w AS (ORDER BY year, month)
""",
    MEMBER_ORDER_GAPS_SQL,
)


def city_month_panel(spark: SparkSession, data_dir: str, days: int = 9) -> DataFrame:
    """Per truck city and month: member-order churn rate, sales, members and order-weighted mean age.

    Orders of trucks missing from the truck table have no city and are left out.
    """
    gaps = member_order_gaps(spark, data_dir)
    truck = tables.dimension(spark, data_dir, "truck").select("truck_id", F.col("primary_city").alias("city"))
    birth = tables.members(spark, data_dir).select("customer_id", "birthday_date")
    j = gaps.join(truck, "truck_id").join(birth, "customer_id")
    return j.groupBy("city", F.year("order_ts").alias("year"), F.month("order_ts").alias("month")).agg(
        F.avg(F.when(F.col("days_to_next").isNotNull(), (F.col("days_to_next") > days).cast("double"))).alias(
            "churn_rate"
        ),
        _sales().alias("sales"),
        F.count_distinct("customer_id").alias("members"),
        F.avg((F.year("order_ts") - F.year("birthday_date")).cast("double")).alias("mean_age"),
    )


CITY_MONTH_PANEL_SQL = with_clean(
    """
SELECT t.primary_city AS city, CAST(year(order_ts) AS INT) AS year, CAST(month(order_ts) AS INT) AS month,
  avg(CAST(days_to_next > 9 AS DOUBLE)) AS churn_rate, CAST(sum(order_total) AS DECIMAL(28,4)) AS sales,
  count(DISTINCT g.customer_id) AS members, avg(CAST(year(order_ts) - year(c.birthday_date) AS DOUBLE)) AS mean_age
FROM member_gaps g JOIN truck t USING (truck_id) JOIN customer_loyalty c USING (customer_id)
GROUP BY 1, 2, 3
""",
    MEMBER_ORDER_GAPS_SQL,
)


def gap_vs_nps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: mean days to next order beside mean survey score, sales, mean order value, members."""
    gaps = member_order_gaps(spark, data_dir)
    yearly = gaps.groupBy(F.year("order_ts").alias("year")).agg(
        F.avg("days_to_next").alias("mean_days_to_next_order"),
        _sales().alias("sales"),
        F.avg(F.col("order_total").cast("double")).alias("mean_order_value"),
        F.count_distinct("customer_id").alias("members"),
    )
    nps = (
        tables.survey_answers(spark, data_dir)
        .filter(F.col("nps_score").isNotNull())
        .groupBy(F.year("survey_ts").alias("year"))
        .agg(F.avg("nps_score").alias("mean_nps"))
    )
    return yearly.join(nps, "year", "left").select(
        "year", "mean_days_to_next_order", "mean_nps", "sales", "mean_order_value", "members"
    )


GAP_VS_NPS_SQL = with_clean(
    """
SELECT y.year, y.mean_days_to_next_order, n.mean_nps, y.sales, y.mean_order_value, y.members
FROM (SELECT CAST(year(order_ts) AS INT) AS year, avg(days_to_next) AS mean_days_to_next_order,
        CAST(sum(order_total) AS DECIMAL(28,4)) AS sales, avg(CAST(order_total AS DOUBLE)) AS mean_order_value,
        count(DISTINCT customer_id) AS members
      FROM member_gaps GROUP BY 1) y
LEFT JOIN (SELECT CAST(year(survey_ts) AS INT) AS year, avg(nps_score) AS mean_nps FROM answers
           WHERE nps_score IS NOT NULL GROUP BY 1) n USING (year)
""",
    MEMBER_ORDER_GAPS_SQL,
)


def nps_by_period(spark: SparkSession, data_dir: str, grain: str = "year_month") -> DataFrame:
    """Mean NPS of survey answers (known trucks, known scores) by year, month of year, or both."""
    truck = tables.dimension(spark, data_dir, "truck").select("truck_id")
    a = tables.survey_answers(spark, data_dir).filter(F.col("nps_score").isNotNull()).join(
        truck, "truck_id", "left_semi"
    )
    year = F.year("survey_ts") if grain in ("year", "year_month") else F.lit(None).cast("int")
    month = F.month("survey_ts") if grain in ("month", "year_month") else F.lit(None).cast("int")
    return a.groupBy(year.alias("year"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("responses"), F.avg("nps_score").alias("mean_nps")
    )


NPS_BY_PERIOD_SQL = with_clean(
    """
SELECT CAST(year(survey_ts) AS INT) AS year, CAST(month(survey_ts) AS INT) AS month, count(*) AS responses,
  avg(nps_score) AS mean_nps
FROM answers WHERE nps_score IS NOT NULL AND truck_id IN (SELECT truck_id FROM truck) GROUP BY 1, 2
"""
)


def signup_effect(spark: SparkSession, data_dir: str, country: str = "United States") -> DataFrame:
    """Ordering before and from the loyalty sign-up, over members with gaps in both phases."""
    m = tables.members(spark, data_dir).filter(
        (F.col("country") == country) & F.col("sign_up_date").isNotNull()
    ).select("customer_id", "sign_up_date")
    o = tables.orders(spark, data_dir).join(m, "customer_id")
    o = o.withColumn(
        "phase", F.when(F.to_date("order_ts") < F.col("sign_up_date"), "before").otherwise("after")
    )
    g = with_order_gaps(o, key=["customer_id", "phase"])
    eligible = (
        g.groupBy("customer_id")
        .agg(
            F.count_if((F.col("phase") == "before") & F.col("days_to_next").isNotNull()).alias("b"),
            F.count_if((F.col("phase") == "after") & F.col("days_to_next").isNotNull()).alias("a"),
        )
        .filter((F.col("b") > 0) & (F.col("a") > 0))
        .select("customer_id")
    )
    e = g.join(eligible, "customer_id", "left_semi")
    return e.groupBy("phase").agg(
        F.count_distinct("customer_id").alias("members"),
        F.count(F.lit(1)).alias("orders"),
        F.avg("days_to_next").alias("mean_gap"),
        F.avg(F.col("order_total").cast("double")).alias("mean_order_value"),
    )


SIGNUP_EFFECT_SQL = with_clean(
    """
SELECT phase, count(DISTINCT customer_id) AS members, count(*) AS orders, avg(gap) AS mean_gap,
  avg(CAST(order_total AS DOUBLE)) AS mean_order_value
FROM phased
WHERE customer_id IN (
  SELECT customer_id FROM phased GROUP BY 1
  HAVING count(gap) FILTER (WHERE phase = 'before') > 0 AND count(gap) FILTER (WHERE phase = 'after') > 0)
GROUP BY 1
""",
    """
phased AS (
  SELECT *, date_diff('day', CAST(order_ts AS DATE),
      CAST(lead(order_ts) OVER (PARTITION BY customer_id, phase ORDER BY order_ts, order_id) AS DATE)) AS gap
  FROM (SELECT o.*, CASE WHEN CAST(o.order_ts AS DATE) < c.sign_up_date THEN 'before' ELSE 'after' END AS phase
        FROM orders o JOIN customer_loyalty c USING (customer_id)
        WHERE c.country = 'United States' AND c.sign_up_date IS NOT NULL)
)
""",
)


def _kpi_lines(spark: SparkSession, data_dir: str, country: str) -> DataFrame:
    truck = tables.dimension(spark, data_dir, "truck").filter(F.col("country") == country).select("truck_id")
    menu = tables.dimension(spark, data_dir, "menu").select("menu_item_id", "sale_price_usd", "cost_of_goods_usd")
    o = tables.orders(spark, data_dir).join(truck, "truck_id", "left_semi")
    registered = tables.members(spark, data_dir).select("customer_id", F.lit(True).alias("is_member"))
    o = o.join(registered, "customer_id", "left").withColumn("is_member", F.coalesce("is_member", F.lit(False)))
    return tables.lines(spark, data_dir).join(o, "order_id").join(menu, "menu_item_id")


def sales_kpi_report(
    spark: SparkSession, data_dir: str, country: str = "United States", grain: str = "year"
) -> DataFrame:
    """Per year (or month): sales, profit, orders, member sales and orders, sign-ups of ordering members."""
    ln = _kpi_lines(spark, data_dir, country)
    year = F.year("order_ts").alias("year")
    month = (F.month("order_ts") if grain == "month" else F.lit(None).cast("int")).alias("month")
    profit = (F.col("sale_price_usd") - F.col("cost_of_goods_usd")) * F.col("quantity")
    kpis = ln.groupBy(year, month).agg(
        F.sum("price").alias("s"),
        F.sum(F.when(F.col("is_member"), F.col("price"))).alias("ms"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct(F.when(F.col("is_member"), F.col("order_id"))).alias("total_member_orders"),
        F.sum(profit).alias("p"),
    )
    ordering = ln.filter(F.col("is_member")).select("customer_id").distinct()
    sign = tables.members(spark, data_dir).join(ordering, "customer_id", "left_semi").filter(
        F.col("sign_up_date").isNotNull()
    )
    s_month = (F.month("sign_up_date") if grain == "month" else F.lit(None).cast("int")).alias("month")
    signups = sign.groupBy(F.year("sign_up_date").alias("year"), s_month).agg(F.count(F.lit(1)).alias("n"))
    out = kpis.join(signups, [kpis.year.eqNullSafe(signups.year), kpis.month.eqNullSafe(signups.month)], "left")
    return out.select(
        kpis.year,
        kpis.month,
        F.round("s", 2).cast("double").alias("total_sales"),
        F.round(F.coalesce("ms", F.lit(0)), 2).cast("double").alias("total_member_sales"),
        "total_orders",
        "total_member_orders",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_sign_ups"),
        F.round("p", 2).cast("double").alias("total_profit"),
    )


def _kpi_sql(month_expr: str, sign_month_expr: str) -> str:
    return with_clean(
        f"""
SELECT k.year, k.month, k.total_sales, k.total_member_sales, k.total_orders, k.total_member_orders,
  CAST(coalesce(s.n, 0) AS BIGINT) AS total_sign_ups, k.total_profit
FROM (
  SELECT CAST(year(order_ts) AS INT) AS year, {month_expr} AS month,
    CAST(round(sum(price), 2) AS DOUBLE) AS total_sales,
    CAST(round(coalesce(sum(price) FILTER (WHERE is_member), 0), 2) AS DOUBLE) AS total_member_sales,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (WHERE is_member) AS total_member_orders,
    CAST(round(sum((sale_price_usd - cost_of_goods_usd) * quantity), 2) AS DOUBLE) AS total_profit
  FROM kpi_lines GROUP BY 1, 2) k
LEFT JOIN (
  SELECT CAST(year(sign_up_date) AS INT) AS year, {sign_month_expr} AS month, count(*) AS n
  FROM customer_loyalty
  WHERE sign_up_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM kpi_lines WHERE is_member)
  GROUP BY 1, 2) s ON k.year = s.year AND k.month IS NOT DISTINCT FROM s.month
""",
        """
kpi_lines AS (
  SELECT l.*, o.order_ts, o.customer_id, m.sale_price_usd, m.cost_of_goods_usd,
    o.customer_id IN (SELECT customer_id FROM customer_loyalty) AS is_member
  FROM lines l JOIN orders o USING (order_id) JOIN menu m USING (menu_item_id) JOIN truck t ON t.truck_id = o.truck_id
  WHERE t.country = 'United States'
)
""",
    )


SALES_KPI_REPORT_SQL = _kpi_sql("CAST(NULL AS INT)", "CAST(NULL AS INT)")
SALES_KPI_REPORT_MONTH_SQL = _kpi_sql("CAST(month(order_ts) AS INT)", "CAST(month(sign_up_date) AS INT)")


def yearly_scorecard(spark: SparkSession, data_dir: str, country: str = "United States", days: int = 14):
    """Year-on-year growth, member share of sales and the yearly order churn rate for one country."""
    k = sales_kpi_report(spark, data_dir, country, "year")
    w = Window.orderBy("year")
    score = k.select(
        "year",
        "total_sales",
        F.round(pct_change("total_sales", F.lag("total_sales").over(w)), 2).alias("yoy_sales_pct"),
        F.round(pct_change("total_member_sales", F.lag("total_member_sales").over(w)), 2).alias(
            "yoy_member_sales_pct"
        ),
        F.round(pct_change("total_sign_ups", F.lag("total_sign_ups").over(w)), 2).alias("yoy_sign_ups_pct"),
        F.round(F.try_divide(F.col("total_member_sales"), F.col("total_sales")) * 100, 2).alias("member_sales_pct"),
    )
    truck = tables.dimension(spark, data_dir, "truck").filter(F.col("country") == country).select("truck_id")
    o = (
        tables.orders(spark, data_dir)
        .join(truck, "truck_id", "left_semi")
        .filter(F.col("customer_id").isNotNull())
    )
    g = with_order_gaps(o).filter(F.col("days_to_next").isNotNull())
    rate = g.groupBy(F.year("order_ts").alias("year")).agg(
        F.round(F.avg((F.col("days_to_next") > days).cast("double")) * 100, 2).alias("churn_rate_pct")
    )
    return score.join(rate, "year", "left")


YEARLY_SCORECARD_SQL = (
    "WITH kpi AS ("
    + SALES_KPI_REPORT_SQL
    + """),
orders2 AS (
  SELECT order_id, customer_id, truck_id, order_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_ts) AS rn__ FROM order_header)
  WHERE rn__ = 1 AND customer_id IS NOT NULL AND truck_id IN (SELECT truck_id FROM truck WHERE country = 'United States')
),
g AS (
  SELECT *, date_diff('day', CAST(order_ts AS DATE),
      CAST(lead(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS DATE)) AS days_to_next
  FROM orders2
),
rate AS (
  SELECT CAST(year(order_ts) AS INT) AS year, round(avg(CAST(days_to_next > 14 AS DOUBLE)) * 100, 2) AS churn_rate_pct
  FROM g WHERE days_to_next IS NOT NULL GROUP BY 1
)
SELECT k.year, k.total_sales,
  round(CASE WHEN lag(total_sales) OVER w <> 0 THEN (total_sales - lag(total_sales) OVER w) / lag(total_sales) OVER w * 100 END, 2) AS yoy_sales_pct,
  round(CASE WHEN lag(total_member_sales) OVER w <> 0 THEN (total_member_sales - lag(total_member_sales) OVER w) / lag(total_member_sales) OVER w * 100 END, 2) AS yoy_member_sales_pct,
  round(CASE WHEN lag(total_sign_ups) OVER w <> 0 THEN (total_sign_ups - lag(total_sign_ups) OVER w) / lag(total_sign_ups) OVER w * 100 END, 2) AS yoy_sign_ups_pct,
  round(CASE WHEN total_sales <> 0 THEN total_member_sales / total_sales * 100 END, 2) AS member_sales_pct,
  r.churn_rate_pct
FROM kpi k LEFT JOIN rate r USING (year)
WINDOW w AS (ORDER BY k.year)
"""
)


def segment_profile(segments: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment of the member feature table: size, shares, churn rate, sales and title.

    ``segments`` maps customer_id to segment.
    """
    f = churn.churn_features(spark, data_dir).select("customer_id", "churned", "monetary")
    j = f.join(segments.select("customer_id", "segment"), "customer_id")
    per = j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("members"),
        (F.avg("churned") * 100).alias("churn_rate"),
        F.sum("monetary").cast("decimal(38,4)").alias("sales"),
    )
    all_w = Window.partitionBy()
    titles = tables.dimension(spark, data_dir, "segment_titles").select(
        F.col("cluster").alias("segment"), "title"
    )
    out = per.select(
        "*",
        (F.col("members") / F.sum("members").over(all_w) * 100).alias("member_share"),
        F.try_divide(F.col("sales").cast("double"), F.sum("sales").over(all_w).cast("double")).alias("_s"),
    ).join(titles, "segment", "left")
    return out.select(
        "segment",
        "title",
        "members",
        "member_share",
        "churn_rate",
        "sales",
        (F.col("_s") * 100).alias("sales_share"),
    )


def member_age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and churned members per right-closed age group and per final-gap band."""
    f = churn.churn_features(spark, data_dir)
    long = f.select(
        "churned",
        F.explode(
            F.array(
                F.struct(F.lit("age").alias("kind"), right_closed_bin("age", AGE_BINS).alias("label")),
                F.struct(F.lit("gap").alias("kind"), right_closed_bin("days_to_next_order", GAP_BANDS).alias("label")),
            )
        ).alias("x"),
    ).select("x.kind", "x.label", "churned")
    return long.groupBy("kind", "label").agg(
        F.count(F.lit(1)).alias("members"), F.sum("churned").cast("bigint").alias("churned_members")
    )


MEMBER_AGE_BINS_SQL = (
    "WITH f AS ("
    + churn.CHURN_FEATURE_TABLE_SQL
    + """)
SELECT 'age' AS kind,
  CASE WHEN age > 0 AND age <= 46 THEN 'Adults' WHEN age > 46 AND age <= 66 THEN 'Middle-Aged Adults'
       WHEN age > 66 AND age <= 83 THEN 'Seniors' END AS label,
  count(*) AS members, CAST(sum(churned) AS BIGINT) AS churned_members
FROM f GROUP BY 1, 2
UNION ALL
SELECT 'gap' AS kind,
  CASE WHEN days_to_next_order > 0 AND days_to_next_order <= 7 THEN 'week'
       WHEN days_to_next_order > 7 AND days_to_next_order <= 14 THEN 'fortnight'
       WHEN days_to_next_order > 14 AND days_to_next_order <= 30 THEN 'month'
       WHEN days_to_next_order > 30 AND days_to_next_order <= 999 THEN 'longer' END AS label,
  count(*) AS members, CAST(sum(churned) AS BIGINT) AS churned_members
FROM f GROUP BY 1, 2
"""
)

FINAL_GAP_PROBABILITIES = (0.1, 0.2, 0.25, 0.4, 0.5, 0.6, 0.75, 0.8, 0.9)


def final_gap_quantiles(spark: SparkSession, data_dir: str, probs=FINAL_GAP_PROBABILITIES) -> DataFrame:
    """Exact quantiles of the days between each member's last two orders, all countries."""
    f = churn.churn_features(spark, data_dir, country=None)
    q = exact_quantiles(f, "days_to_next_order", probs)
    return q.select("probability", F.col("n").alias("members"), "quantile")


FINAL_GAP_QUANTILES_SQL = (
    "WITH f AS ("
    + churn.CHURN_FEATURE_TABLE_SQL.replace("AND country = 'United States'", "")
    + ")\n"
    + " UNION ALL ".join(
        f"SELECT CAST({p} AS DOUBLE) AS probability, count(days_to_next_order) AS members, "
        f"quantile_cont(days_to_next_order, {p}) AS quantile FROM f"
        for p in FINAL_GAP_PROBABILITIES
    )
)

APPROX_GAP_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.95)


def order_gap_quantiles_approx(
    spark: SparkSession, data_dir: str, probs=APPROX_GAP_PROBABILITIES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of member order gaps per truck country (rank error about 1/accuracy)."""
    truck = tables.dimension(spark, data_dir, "truck").select("truck_id", "country")
    g = member_order_gaps(spark, data_dir).filter(F.col("days_to_next").isNotNull()).join(truck, "truck_id")
    per = g.groupBy("country").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("days_to_next", list(probs), accuracy).alias("q"),
    )
    return per.select(
        "country",
        F.posexplode("q").alias("i", "value"),
        "gaps",
    ).select(
        "country",
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("probability"),
        "gaps",
        F.col("value").cast("int").alias("value"),
    )
