"""Sales reporting by country, day, daypart, truck, city, site and segment."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType, TimestampNTZType, IntegerType

from curbside.functions.columns import daypart
from curbside.operators.relational import correlation_matrix
from curbside.plans.sql_common import with_clean
from curbside.sources import storage, tables

TEMPERATURES = (
    "avg_temperature_air_2m_f",
    "avg_temperature_wetbulb_2m_f",
    "avg_temperature_dewpoint_2m_f",
    "avg_temperature_feelslike_2m_f",
    "avg_temperature_windchill_2m_f",
)


def _sales():
    return F.sum("order_total").cast("decimal(28,4)")


def _orders_with_truck(spark: SparkSession, data_dir: str, how: str = "left") -> DataFrame:
    truck = tables.dimension(spark, data_dir, "truck").select("truck_id", "primary_city", "country")
    return tables.orders(spark, data_dir).join(truck, "truck_id", how)


def country_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty members and distinct orders per country (countries present in both)."""
    m = tables.members(spark, data_dir).filter(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("members")
    )
    truck = tables.dimension(spark, data_dir, "truck").select("truck_id", "country")
    o = (
        tables.read_table(spark, data_dir, "order_header")
        .select("order_id", "truck_id")
        .join(truck, "truck_id")
        .groupBy("country")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return m.join(o, "country").select("country", "members", "orders")


COUNTRY_MARKET_SIZE_SQL = """
SELECT m.country, m.members, o.orders
FROM (SELECT country, count(*) AS members FROM customer_loyalty WHERE country IS NOT NULL GROUP BY 1) m
JOIN (SELECT t.country, count(DISTINCT h.order_id) AS orders FROM order_header h JOIN truck t USING (truck_id)
      GROUP BY 1) o USING (country)
"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date: guest and member orders, members, sales, sign-ups and the peak sign-up flag."""
    o = tables.orders(spark, data_dir)
    days = o.groupBy(F.to_date("order_ts").alias("order_date")).agg(
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("guest_orders"),
        F.count("customer_id").alias("member_orders"),
        F.count_distinct("customer_id").alias("members"),
        _sales().alias("sales"),
    )
    signups = (
        tables.members(spark, data_dir)
        .filter(F.col("sign_up_date").isNotNull())
        .groupBy(F.col("sign_up_date").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("sign_ups"))
    )
    out = days.join(signups, "order_date", "left").withColumn("sign_ups", F.coalesce("sign_ups", F.lit(0)))
    peak = out.select(F.max("sign_ups")).scalar()
    return out.withColumn("is_peak_sign_up", F.col("sign_ups") == peak)


DAILY_ACTIVITY_SQL = with_clean(
    """
SELECT *, sign_ups = max(sign_ups) OVER () AS is_peak_sign_up FROM (
  SELECT d.*, coalesce(s.sign_ups, 0) AS sign_ups
  FROM (SELECT CAST(order_ts AS DATE) AS order_date,
          count(*) FILTER (WHERE customer_id IS NULL) AS guest_orders,
          count(customer_id) AS member_orders, count(DISTINCT customer_id) AS members,
          CAST(sum(order_total) AS DECIMAL(28,4)) AS sales
        FROM orders GROUP BY 1) d
  LEFT JOIN (SELECT sign_up_date, count(*) AS sign_ups FROM customer_loyalty
             WHERE sign_up_date IS NOT NULL GROUP BY 1) s ON s.sign_up_date = d.order_date
)
"""
)


def daypart_sales(spark: SparkSession, data_dir: str, scheme: str = "a") -> DataFrame:
    """Orders, member orders and sales per truck city and daypart of the order time."""
    o = _orders_with_truck(spark, data_dir)
    return o.groupBy(F.col("primary_city").alias("city"), daypart("order_ts", scheme).alias("daypart")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("customer_id").alias("member_orders"),
        _sales().alias("sales"),
    )


DAYPART_SALES_SQL = with_clean(
    """
SELECT t.primary_city AS city,
  CASE WHEN hour(order_ts) BETWEEN 5 AND 11 THEN 'Morning' WHEN hour(order_ts) BETWEEN 12 AND 16 THEN 'Afternoon'
       WHEN hour(order_ts) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS daypart,
  count(*) AS orders, count(o.customer_id) AS member_orders, CAST(sum(order_total) AS DECIMAL(28,4)) AS sales
FROM orders o LEFT JOIN truck t USING (truck_id) GROUP BY 1, 2
"""
)


def truck_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per truck and year (summed once per order), with the truck's city."""
    o = _orders_with_truck(spark, data_dir)
    return o.groupBy("truck_id", "primary_city", F.year("order_ts").alias("year")).agg(
        _sales().alias("total_sales_per_year")
    )


TRUCK_YEAR_SALES_SQL = with_clean(
    """
SELECT o.truck_id, t.primary_city, CAST(year(order_ts) AS INT) AS year,
  CAST(sum(order_total) AS DECIMAL(28,4)) AS total_sales_per_year
FROM orders o LEFT JOIN truck t USING (truck_id) GROUP BY 1, 2, 3
"""
)


def _in_latest_month(o: DataFrame) -> DataFrame:
    """Orders in the calendar month of the greatest order_ts (one reference to the anchor)."""
    latest = o.select(F.max("order_ts")).scalar()
    return o.filter(F.trunc(F.to_date("order_ts"), "month") == F.trunc(F.to_date(latest), "month"))


def truck_last_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each truck's sales in the latest month of the data."""
    last = _in_latest_month(tables.orders(spark, data_dir))
    return last.groupBy("truck_id", F.year("order_ts").alias("year"), F.month("order_ts").alias("month")).agg(
        _sales().alias("total_sales_per_month")
    )


TRUCK_LAST_MONTH_SALES_SQL = with_clean(
    """
SELECT truck_id, CAST(year(order_ts) AS INT) AS year, CAST(month(order_ts) AS INT) AS month,
  CAST(sum(order_total) AS DECIMAL(28,4)) AS total_sales_per_month
FROM orders
WHERE year(order_ts) = year((SELECT max(order_ts) FROM orders))
  AND month(order_ts) = month((SELECT max(order_ts) FROM orders))
GROUP BY 1, 2, 3
"""
)


def city_last_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each truck city's sales in the latest month of the data (unknown trucks dropped)."""
    truck = tables.dimension(spark, data_dir, "truck").select("truck_id", "primary_city")
    last = _in_latest_month(tables.orders(spark, data_dir)).join(truck, "truck_id")
    return last.groupBy(
        F.col("primary_city").alias("city"), F.year("order_ts").alias("year"), F.month("order_ts").alias("month")
    ).agg(_sales().alias("sales"))


CITY_LAST_MONTH_SALES_SQL = with_clean(
    """
SELECT t.primary_city AS city, CAST(year(order_ts) AS INT) AS year, CAST(month(order_ts) AS INT) AS month,
  CAST(sum(order_total) AS DECIMAL(28,4)) AS sales
FROM orders o JOIN truck t USING (truck_id)
WHERE year(order_ts) = year((SELECT max(order_ts) FROM orders))
  AND month(order_ts) = month((SELECT max(order_ts) FROM orders))
GROUP BY 1, 2, 3
"""
)


def location_sales_summary(spark: SparkSession, data_dir: str, min_sales: float = 50000) -> DataFrame:
    """Per sale site: city, country, distinct members and sales, sites above ``min_sales`` only."""
    loc = (
        tables.dimension(spark, data_dir, "locations")
        .groupBy("location_id")
        .agg(F.min("city").alias("city"), F.min("country").alias("country"))
    )
    per_site = tables.orders(spark, data_dir).groupBy("location_id").agg(
        F.count_distinct("customer_id").alias("members"), _sales().alias("sales")
    )
    out = loc.join(per_site, "location_id", "left").select(
        "location_id",
        "city",
        "country",
        F.coalesce("members", F.lit(0)).alias("members"),
        F.coalesce("sales", F.lit(0)).cast("decimal(28,4)").alias("sales"),
    )
    return out.filter(F.col("sales") > F.lit(min_sales))


LOCATION_SALES_SUMMARY_SQL = with_clean(
    """
SELECT * FROM (
  SELECT l.location_id, l.city, l.country, coalesce(s.members, 0) AS members,
    CAST(coalesce(s.sales, 0) AS DECIMAL(28,4)) AS sales
  FROM (SELECT location_id, min(city) AS city, min(country) AS country FROM locations GROUP BY 1) l
  LEFT JOIN (SELECT location_id, count(DISTINCT customer_id) AS members, sum(order_total) AS sales
             FROM orders GROUP BY 1) s USING (location_id)
) WHERE sales > 50000
"""
)


def truck_lifetime_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime orders and sales of every truck, zero for trucks that never sold."""
    truck = tables.dimension(spark, data_dir, "truck").select("truck_id", "primary_city", "country")
    per_truck = tables.orders(spark, data_dir).groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("orders"), _sales().alias("lifetime_sales")
    )
    return truck.join(per_truck, "truck_id", "left").select(
        "truck_id",
        "primary_city",
        "country",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("lifetime_sales", F.lit(0)).cast("decimal(28,4)").alias("lifetime_sales"),
    )


TRUCK_LIFETIME_SALES_SQL = with_clean(
    """
SELECT t.truck_id, t.primary_city, t.country, coalesce(s.orders, 0) AS orders,
  CAST(coalesce(s.sales, 0) AS DECIMAL(28,4)) AS lifetime_sales
FROM truck t LEFT JOIN (SELECT truck_id, count(*) AS orders, sum(order_total) AS sales FROM orders GROUP BY 1) s
  USING (truck_id)
"""
)


def truck_menu_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every truck with the menu items of its menu type and their current prices."""
    truck = tables.dimension(spark, data_dir, "truck").select("truck_id", "primary_city", "menu_type_id")
    menu = tables.dimension(spark, data_dir, "menu")
    return truck.join(menu, "menu_type_id").select(
        "truck_id", "primary_city", "menu_item_id", "menu_item_name", "truck_brand_name", "sale_price_usd"
    )


TRUCK_MENU_PRICE_LIST_SQL = """
SELECT t.truck_id, t.primary_city, m.menu_item_id, m.menu_item_name, m.truck_brand_name, m.sale_price_usd
FROM truck t JOIN menu m USING (menu_type_id)
"""


def orders_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the five daily temperatures of its truck's city (null when unknown)."""
    truck = tables.dimension(spark, data_dir, "truck").select("truck_id", "primary_city")
    weather = tables.dimension(spark, data_dir, "weather_daily").withColumnRenamed("city", "primary_city")
    o = tables.orders(spark, data_dir).join(truck, "truck_id", "left").withColumn(
        "date_valid_std", F.to_date("order_ts")
    )
    return o.join(weather, ["primary_city", "date_valid_std"], "left").select(
        "order_id", "customer_id", "truck_id", "primary_city", "order_ts", "order_total", *TEMPERATURES
    )


ORDERS_WITH_WEATHER_SQL = with_clean(
    f"""
SELECT o.order_id, o.customer_id, o.truck_id, t.primary_city, o.order_ts, o.order_total,
  {", ".join("w." + c for c in TEMPERATURES)}
FROM orders o LEFT JOIN truck t USING (truck_id)
LEFT JOIN weather_daily w ON w.city = t.primary_city AND w.date_valid_std = CAST(o.order_ts AS DATE)
"""
)

CORRELATION_VARIABLES = ("sales", "orders") + TEMPERATURES


def weather_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between daily city sales, order counts and the five temperatures.

    All 21 pairs are computed in one aggregation over the city-day table, each
    over the city-days where both variables are present; constant variables
    and fewer than two pairs give null.
    """
    truck = tables.dimension(spark, data_dir, "truck").select("truck_id", "primary_city")
    days = (
        tables.orders(spark, data_dir)
        .join(truck, "truck_id")
        .groupBy("primary_city", F.to_date("order_ts").alias("date_valid_std"))
        .agg(F.sum("order_total").cast("double").alias("sales"), F.count(F.lit(1)).cast("double").alias("orders"))
    )
    weather = tables.dimension(spark, data_dir, "weather_daily").withColumnRenamed("city", "primary_city")
    return correlation_matrix(days.join(weather, ["primary_city", "date_valid_std"], "left"), CORRELATION_VARIABLES)


def _corr_sql(a: str, b: str) -> str:
    return (
        f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 THEN NULL "
        f"WHEN stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) = 0 "
        f"OR stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL "
        f"ELSE covar_samp({a}, {b}) / (stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) "
        f"* stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL)) END"
    )


WEATHER_SALES_CORRELATION_SQL = with_clean(
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{x}' AS column_a, '{y}' AS column_b, "
        f"count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS pairs, {_corr_sql(x, y)} AS correlation "
        f"FROM city_days"
        for x, y in itertools.permutations(CORRELATION_VARIABLES, 2)
    )
    + ")",
    f"""
city_days AS (
  SELECT d.sales, d.orders, {", ".join("w." + c for c in TEMPERATURES)}
  FROM (SELECT t.primary_city, CAST(o.order_ts AS DATE) AS d, CAST(sum(order_total) AS DOUBLE) AS sales,
          CAST(count(*) AS DOUBLE) AS orders
        FROM orders o JOIN truck t USING (truck_id) GROUP BY 1, 2) d
  LEFT JOIN weather_daily w ON w.city = d.primary_city AND w.date_valid_std = d.d
)
""",
)


def truck_naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE and R2 per year of predicting a truck's month by its previous month's sales."""
    monthly = (
        tables.orders(spark, data_dir)
        .groupBy("truck_id", F.trunc(F.to_date("order_ts"), "month").alias("period"))
        .agg(F.sum("order_total").cast("double").alias("actual"))
    )
    prev = monthly.select(
        "truck_id", F.add_months("period", 1).alias("period"), F.col("actual").alias("predicted")
    )
    pairs = monthly.join(prev, ["truck_id", "period"]).filter(
        F.col("actual").isNotNull() & F.col("predicted").isNotNull()
    )
    err2 = (F.col("actual") - F.col("predicted")) ** 2
    per_year = pairs.groupBy(F.year("period").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err2).alias("mse"),
        F.sum(err2).alias("sse"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("sst"),
    )
    return per_year.select(
        "year",
        "rows",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
    )


TRUCK_NAIVE_FORECAST_METRICS_SQL = with_clean(
    """
SELECT CAST(year(period) AS INT) AS year, count(*) AS rows, avg((actual - predicted) ^ 2) AS mse,
  sqrt(avg((actual - predicted) ^ 2)) AS rmse,
  CASE WHEN var_pop(actual) * count(*) > 0 THEN 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*))
  END AS r2
FROM (SELECT a.period, a.actual, p.actual AS predicted FROM monthly a
      JOIN monthly p ON p.truck_id = a.truck_id AND p.period + INTERVAL 1 MONTH = a.period
      WHERE a.actual IS NOT NULL AND p.actual IS NOT NULL)
GROUP BY 1
""",
    """
monthly AS (SELECT truck_id, date_trunc('month', order_ts)::DATE AS period, CAST(sum(order_total) AS DOUBLE) AS actual
            FROM orders GROUP BY 1, 2)
""",
)


def last_order_snapshot(spark: SparkSession, data_dir: str, country: str = "United States") -> DataFrame:
    """Lines of each member's latest orders (all orders at its greatest order_ts), one country."""
    m = tables.members(spark, data_dir).filter(F.col("country") == country).select("customer_id")
    mo = tables.orders(spark, data_dir).join(m, "customer_id", "left_semi")
    last = mo.groupBy("customer_id").agg(F.max("order_ts").alias("_max_ts"))
    latest = mo.join(last, "customer_id").filter(F.col("order_ts") == F.col("_max_ts"))
    return latest.join(tables.lines(spark, data_dir), "order_id").select(
        "customer_id", "order_id", "order_ts", "order_total", "order_detail_id", "menu_item_id", "quantity", "price"
    )


def last_order_snapshot_table(spark: SparkSession, data_dir: str, country: str = "United States") -> DataFrame:
    """Write the latest-order snapshot as table ``last_order_snapshot``, which replaces the one before.

    Other sessions read it with ``storage.latest_table``.
    """
    return storage.publish_table(last_order_snapshot(spark, data_dir, country), "last_order_snapshot")


LAST_ORDER_SNAPSHOT_TABLE_SQL = with_clean(
    """
SELECT o.customer_id, o.order_id, o.order_ts, o.order_total, l.order_detail_id, l.menu_item_id, l.quantity, l.price
FROM orders o JOIN lines l USING (order_id)
WHERE o.customer_id IN (SELECT customer_id FROM customer_loyalty WHERE country = 'United States')
  AND o.order_ts = (SELECT max(order_ts) FROM orders o2 WHERE o2.customer_id = o.customer_id)
"""
)

EXTRACT_SCHEMA = StructType(
    [
        StructField("order_detail_id", LongType()),
        StructField("order_id", LongType()),
        StructField("line_number", IntegerType()),
        StructField("menu_item_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", DecimalType(18, 4)),
        StructField("price", DecimalType(18, 4)),
        StructField("order_ts", TimestampNTZType()),
        StructField("truck_id", LongType()),
        StructField("location_id", LongType()),
        StructField("customer_id", LongType()),
    ]
)


def product_reporting_extract(spark: SparkSession, data_dir: str, country: str = "United States") -> DataFrame:
    """Export one country's order lines and the menu items they sold as two CSV folders.

    Returns the exported lines, read back from the CSV with its schema.
    """
    loc = tables.dimension(spark, data_dir, "locations").filter(F.col("country") == country).select("location_id")
    o = tables.orders(spark, data_dir).join(loc, "location_id", "left_semi").select(
        "order_id", "order_ts", "truck_id", "location_id", "customer_id"
    )
    ln = tables.lines(spark, data_dir).join(o, "order_id").select(*[f.name for f in EXTRACT_SCHEMA.fields])
    exported = storage.read_csv(spark, storage.write_csv(ln, "product_lines"), EXTRACT_SCHEMA)
    menu = tables.dimension(spark, data_dir, "menu")
    sold = menu.join(exported.select("menu_item_id").distinct(), "menu_item_id", "left_semi")
    storage.write_csv(sold, "product_menu_items")
    return exported


PRODUCT_REPORTING_EXTRACT_SQL = with_clean(
    """
SELECT l.order_detail_id, l.order_id, l.line_number, l.menu_item_id, l.quantity, l.unit_price, l.price,
  o.order_ts, o.truck_id, o.location_id, o.customer_id
FROM lines l JOIN orders o USING (order_id)
WHERE o.location_id IN (SELECT location_id FROM locations WHERE country = 'United States')
"""
)


def segment_month_sales(segments: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, distinct orders and members per year, month, segment and truck city.

    ``segments`` maps customer_id to segment; members without a segment drop out.
    """
    truck = tables.dimension(spark, data_dir, "truck").select("truck_id", "primary_city")
    mo = tables.member_orders(spark, data_dir).join(segments.select("customer_id", "segment"), "customer_id")
    mo = mo.join(truck, "truck_id", "left")
    return mo.groupBy(
        F.year("order_ts").alias("year"),
        F.month("order_ts").alias("month"),
        "segment",
        F.col("primary_city").alias("city"),
    ).agg(_sales().alias("sales"), F.count_distinct("order_id").alias("orders"),
          F.count_distinct("customer_id").alias("members"))


def sales_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their order's time, truck, site and member and the item's and site's attributes.

    The modelling table of the product and truck models; menu and locations
    are fixed tables joined by broadcast.
    """
    menu = tables.dimension(spark, data_dir, "menu").select(
        "menu_item_id", "menu_type", "truck_brand_name", "menu_item_name", "item_category", "item_subcategory",
        "sale_price_usd", "cost_of_goods_usd",
    )
    loc = tables.dimension(spark, data_dir, "locations").select("location_id", "location", "city", "country")
    o = tables.orders(spark, data_dir).select("order_id", "order_ts", "truck_id", "location_id", "customer_id")
    return (
        tables.lines(spark, data_dir)
        .join(o, "order_id")
        .join(menu, "menu_item_id", "left")
        .join(loc, "location_id", "left")
        .select(
            "order_detail_id", "order_id", "line_number", "menu_item_id", "quantity", "unit_price", "price",
            "order_ts", "truck_id", "location_id", "customer_id", "menu_type", "truck_brand_name", "menu_item_name",
            "item_category", "item_subcategory", "sale_price_usd", "cost_of_goods_usd", "location", "city", "country",
        )
    )


SALES_WIDE_TABLE_SQL = with_clean(
    """
SELECT l.order_detail_id, l.order_id, l.line_number, l.menu_item_id, l.quantity, l.unit_price, l.price,
  o.order_ts, o.truck_id, o.location_id, o.customer_id, m.menu_type, m.truck_brand_name, m.menu_item_name,
  m.item_category, m.item_subcategory, m.sale_price_usd, m.cost_of_goods_usd, c.location, c.city, c.country
FROM lines l JOIN orders o USING (order_id) LEFT JOIN menu m USING (menu_item_id)
LEFT JOIN locations c ON c.location_id = o.location_id
"""
)
