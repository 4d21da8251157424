"""Menu economics, health flags and item demand history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from curbside.functions.columns import flag_yn, pct_change
from curbside.plans.sql_common import with_clean
from curbside.sources import tables

HEALTH_SCHEMA = StructType(
    [
        StructField(
            "menu_item_health_metrics",
            ArrayType(
                StructType(
                    [
                        StructField("ingredients", ArrayType(StringType())),
                        StructField("is_dairy_free_flag", StringType()),
                        StructField("is_gluten_free_flag", StringType()),
                        StructField("is_healthy_flag", StringType()),
                        StructField("is_nut_free_flag", StringType()),
                    ]
                )
            ),
        ),
        StructField("menu_item_id", LongType()),
    ]
)

# Output flag columns and the JSON fields they come from.
HEALTH_FLAGS = (
    ("healthy", "is_healthy_flag"),
    ("gluten_free", "is_gluten_free_flag"),
    ("dairy_free", "is_dairy_free_flag"),
    ("nut_free", "is_nut_free_flag"),
)


def menu_catalog_of(menu: DataFrame) -> DataFrame:
    """Menu rows with unit profit, margin and one row per health record of the item's JSON."""
    parsed = menu.withColumn("_h", F.from_json("menu_item_health_metrics_obj", HEALTH_SCHEMA))
    rows = parsed.withColumn("_rec", F.explode_outer("_h.menu_item_health_metrics"))
    unit_profit = (F.col("sale_price_usd") - F.col("cost_of_goods_usd")).cast("decimal(19,4)")
    return rows.select(
        "menu_item_id",
        "menu_item_name",
        "menu_type",
        "truck_brand_name",
        "item_category",
        "item_subcategory",
        "sale_price_usd",
        "cost_of_goods_usd",
        unit_profit.alias("unit_profit"),
        F.when(F.col("sale_price_usd") != 0, unit_profit.cast("double") / F.col("sale_price_usd").cast("double") * 100)
        .alias("margin_pct"),
        *[flag_yn(F.col(f"_rec.{src}")).alias(out) for out, src in HEALTH_FLAGS],
    )


def menu_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The menu with unit profit, margin and the four health flags unpacked from its JSON."""
    return menu_catalog_of(tables.read_table(spark, data_dir, "menu"))


def _flag_sql(field: str) -> str:
    return (
        f"CAST(CASE WHEN r.{field} = 'Y' THEN 1 WHEN r.{field} = 'N' THEN 0 END AS INT)"
    )


MENU_CATALOG_SQL = f"""
SELECT m.menu_item_id, m.menu_item_name, m.menu_type, m.truck_brand_name, m.item_category, m.item_subcategory,
  m.sale_price_usd, m.cost_of_goods_usd, CAST(m.sale_price_usd - m.cost_of_goods_usd AS DECIMAL(19,4)) AS unit_profit,
  CASE WHEN m.sale_price_usd <> 0
       THEN CAST(m.sale_price_usd - m.cost_of_goods_usd AS DOUBLE) / CAST(m.sale_price_usd AS DOUBLE) * 100 END
    AS margin_pct,
  {_flag_sql('is_healthy_flag')} AS healthy, {_flag_sql('is_gluten_free_flag')} AS gluten_free,
  {_flag_sql('is_dairy_free_flag')} AS dairy_free, {_flag_sql('is_nut_free_flag')} AS nut_free
FROM menu m
LEFT JOIN (
  SELECT menu_item_id AS id_, unnest(from_json(json_extract(menu_item_health_metrics_obj, '$.menu_item_health_metrics'),
    '[{{"is_dairy_free_flag": "VARCHAR", "is_gluten_free_flag": "VARCHAR", "is_healthy_flag": "VARCHAR",
       "is_nut_free_flag": "VARCHAR"}}]')) AS r
  FROM menu WHERE json_valid(menu_item_health_metrics_obj)
) h ON h.id_ = m.menu_item_id
"""

DEFAULT_SELECTIONS = {"item_category": ["Main", "Snack"], "truck_brand_name": ["All"]}
DEFAULT_BOUNDS = {"sale_price_usd": [5, 15]}


def filter_catalog(catalog: DataFrame, selections: dict, bounds: dict) -> DataFrame:
    """Keep rows whose values are in each selection list and within each inclusive range.

    A list that contains 'All', or is empty, puts no condition on its column.
    Null values fail any condition on their column.
    """
    cond = F.lit(True)
    for col, values in selections.items():
        if not values or "All" in values:
            continue
        cond = cond & F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    for col, (lo, hi) in bounds.items():
        cond = cond & F.coalesce(F.col(col).between(lo, hi), F.lit(False))
    return catalog.filter(cond)


def menu_catalog_filter(
    spark: SparkSession, data_dir: str, selections: dict | None = None, bounds: dict | None = None
) -> DataFrame:
    """The menu catalogue filtered as the product page's facet and range filters do."""
    sel = DEFAULT_SELECTIONS if selections is None else selections
    bnd = DEFAULT_BOUNDS if bounds is None else bounds
    return filter_catalog(menu_catalog(spark, data_dir), sel, bnd).select(
        "menu_item_id",
        "menu_item_name",
        "truck_brand_name",
        "item_category",
        "item_subcategory",
        "sale_price_usd",
        "unit_profit",
        "healthy",
    )


MENU_CATALOG_FILTER_SQL = (
    "SELECT menu_item_id, menu_item_name, truck_brand_name, item_category, item_subcategory, sale_price_usd, "
    "unit_profit, healthy FROM ("
    + MENU_CATALOG_SQL
    + ") WHERE item_category IN ('Main', 'Snack') AND sale_price_usd BETWEEN 5 AND 15"
)


def _country_lines(spark: SparkSession, data_dir: str, country: str) -> DataFrame:
    loc = tables.dimension(spark, data_dir, "locations").filter(F.col("country") == country).select("location_id")
    o = tables.orders(spark, data_dir).join(loc, "location_id", "left_semi").select("order_id", "order_ts")
    return tables.lines(spark, data_dir).join(o, "order_id")


def item_quantity_by_year(
    spark: SparkSession,
    data_dir: str,
    country: str = "United States",
    partial_year: int = 2022,
    months_seen: int = 10,
) -> DataFrame:
    """Quantity per item and year in one country, the partial year annualised, plus an all-years row."""
    ln = _country_lines(spark, data_dir, country)
    yearly = ln.groupBy("menu_item_id", F.year("order_ts").alias("year")).agg(
        F.sum("quantity").cast("bigint").alias("total_qty")
    )
    scaled = F.col("total_qty") * 12
    annual = F.when(
        F.col("year") == partial_year,
        F.when(scaled > 0, F.floor((scaled + (months_seen - 1)) / months_seen)).otherwise(
            -F.floor(-scaled / months_seen)
        ),
    ).otherwise(F.col("total_qty"))
    by_year = yearly.select("menu_item_id", "year", "total_qty", annual.cast("bigint").alias("annualised_qty"))
    overall = yearly.groupBy("menu_item_id").agg(F.sum("total_qty").alias("total_qty")).select(
        "menu_item_id",
        F.lit(None).cast("int").alias("year"),
        "total_qty",
        F.col("total_qty").alias("annualised_qty"),
    )
    return by_year.unionByName(overall)


ITEM_QUANTITY_BY_YEAR_SQL = with_clean(
    """
SELECT menu_item_id, year, total_qty,
  CAST(CASE WHEN year = 2022 THEN ceil(total_qty * 12 / 10) ELSE total_qty END AS BIGINT) AS annualised_qty
FROM (SELECT l.menu_item_id, CAST(year(o.order_ts) AS INT) AS year, CAST(sum(l.quantity) AS BIGINT) AS total_qty
      FROM lines l JOIN orders o USING (order_id)
      WHERE o.location_id IN (SELECT location_id FROM locations WHERE country = 'United States') GROUP BY 1, 2)
UNION ALL
SELECT l.menu_item_id, CAST(NULL AS INT) AS year, CAST(sum(l.quantity) AS BIGINT) AS total_qty,
  CAST(sum(l.quantity) AS BIGINT) AS annualised_qty
FROM lines l JOIN orders o USING (order_id)
WHERE o.location_id IN (SELECT location_id FROM locations WHERE country = 'United States') GROUP BY 1
"""
)


def item_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and year: quantity and revenue at today's price, growth against the previous year."""
    menu = tables.dimension(spark, data_dir, "menu").select("menu_item_id", "sale_price_usd")
    o = tables.orders(spark, data_dir).select("order_id", "order_ts")
    ln = tables.lines(spark, data_dir).join(o, "order_id").join(menu, "menu_item_id")
    yearly = ln.groupBy("menu_item_id", F.year("order_ts").alias("year")).agg(
        F.sum("quantity").cast("bigint").alias("quantity"), F.max("sale_price_usd").alias("price")
    )
    yearly = yearly.withColumn("revenue", (F.col("quantity") * F.col("price")).cast("decimal(38,4)")).drop("price")
    prev = yearly.select(
        "menu_item_id", (F.col("year") + 1).alias("year"), F.col("quantity").alias("pq"), F.col("revenue").alias("pr")
    )
    return yearly.join(prev, ["menu_item_id", "year"], "left").select(
        "menu_item_id",
        "year",
        "quantity",
        "revenue",
        pct_change("quantity", "pq").alias("qty_growth_pct"),
        pct_change("revenue", "pr").alias("revenue_growth_pct"),
    )


ITEM_YOY_GROWTH_SQL = with_clean(
    """
SELECT c.menu_item_id, c.year, c.quantity, c.revenue,
  CASE WHEN p.quantity <> 0 THEN (c.quantity - p.quantity) * 100.0 / p.quantity END AS qty_growth_pct,
  CASE WHEN p.revenue <> 0 THEN CAST(c.revenue - p.revenue AS DOUBLE) * 100.0 / CAST(p.revenue AS DOUBLE) END
    AS revenue_growth_pct
FROM y c LEFT JOIN y p ON p.menu_item_id = c.menu_item_id AND p.year = c.year - 1
""",
    """
y AS (SELECT l.menu_item_id, CAST(year(o.order_ts) AS INT) AS year, CAST(sum(l.quantity) AS BIGINT) AS quantity,
        CAST(sum(l.quantity) * any_value(m.sale_price_usd) AS DECIMAL(38,4)) AS revenue
      FROM lines l JOIN orders o USING (order_id) JOIN menu m USING (menu_item_id) GROUP BY 1, 2)
""",
)


def item_yearly_comparison(
    spark: SparkSession,
    data_dir: str,
    country: str = "United States",
    years: tuple[int, ...] = (2019, 2020, 2021, 2022),
    months_seen: int = 10,
) -> DataFrame:
    """Each item's quantity and takings of every year in one row, with the increase from year to year.

    The last year is partial: its values are scaled from ``months_seen`` to twelve months.
    """
    ln = _country_lines(spark, data_dir, country).withColumn("year", F.year("order_ts")).filter(F.col("year").isin(*years))
    totals = [
        (F.sum(F.when(F.col("year") == year, F.col(source))).cast("double") / (months_seen if year == years[-1] else 12) * 12).alias(
            f"{year}_{name}"
        )
        for year in years
        for name, source in (("quantity", "quantity"), ("price", "price"))
    ]
    increases = [
        pct_change(f"{year}_{name}", f"{before}_{name}").alias(f"{name}_increase_{year}_pct")
        for before, year in zip(years, years[1:])
        for name in ("quantity", "price")
    ]
    return ln.groupBy("menu_item_id").agg(*totals).select("*", *increases)


ITEM_YEARLY_COMPARISON_SQL = with_clean(
    """
SELECT *,
  ("2020_quantity" - "2019_quantity") / nullif("2019_quantity", 0) * 100 AS quantity_increase_2020_pct,
  ("2020_price" - "2019_price") / nullif("2019_price", 0) * 100 AS price_increase_2020_pct,
  ("2021_quantity" - "2020_quantity") / nullif("2020_quantity", 0) * 100 AS quantity_increase_2021_pct,
  ("2021_price" - "2020_price") / nullif("2020_price", 0) * 100 AS price_increase_2021_pct,
  ("2022_quantity" - "2021_quantity") / nullif("2021_quantity", 0) * 100 AS quantity_increase_2022_pct,
  ("2022_price" - "2021_price") / nullif("2021_price", 0) * 100 AS price_increase_2022_pct
FROM (
  SELECT menu_item_id,
    CAST(sum(quantity) FILTER (year(order_ts) = 2019) AS DOUBLE) AS "2019_quantity",
    CAST(sum(price) FILTER (year(order_ts) = 2019) AS DOUBLE) AS "2019_price",
    CAST(sum(quantity) FILTER (year(order_ts) = 2020) AS DOUBLE) AS "2020_quantity",
    CAST(sum(price) FILTER (year(order_ts) = 2020) AS DOUBLE) AS "2020_price",
    CAST(sum(quantity) FILTER (year(order_ts) = 2021) AS DOUBLE) AS "2021_quantity",
    CAST(sum(price) FILTER (year(order_ts) = 2021) AS DOUBLE) AS "2021_price",
    CAST(sum(quantity) FILTER (year(order_ts) = 2022) AS DOUBLE) / 10 * 12 AS "2022_quantity",
    CAST(sum(price) FILTER (year(order_ts) = 2022) AS DOUBLE) / 10 * 12 AS "2022_price"
  FROM lines JOIN orders USING (order_id)
  WHERE location_id IN (SELECT location_id FROM locations WHERE country = 'United States')
    AND year(order_ts) BETWEEN 2019 AND 2022
  GROUP BY menu_item_id)
"""
)
