"""SQL fragments for the reference queries that tests run on DuckDB.

The reference queries restate what a job returns in plain SQL over the source
tables (registered as views under their table names), so that tests can
compare a job's rows with an independent computation.
"""

# Orders once per order_id (earliest landed copy), order lines once per
# order_detail_id, member orders, survey answers once per response_id.
CLEAN_SOURCES_SQL = """
orders AS (
  SELECT order_id, customer_id, truck_id, location_id, order_ts, order_currency, order_total
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_ts) AS rn__ FROM order_header)
  WHERE rn__ = 1
),
lines AS (
  SELECT * EXCLUDE (rn__)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_detail_id) AS rn__ FROM order_detail)
  WHERE rn__ = 1
),
member_orders AS (
  SELECT * FROM orders WHERE customer_id IN (SELECT customer_id FROM customer_loyalty)
),
answers AS (
  SELECT * EXCLUDE (rn__)
  FROM (SELECT *, row_number() OVER (PARTITION BY response_id) AS rn__ FROM truck_survey)
  WHERE rn__ = 1
)
"""

# Member orders with the calendar days to the same member's next order.
MEMBER_ORDER_GAPS_SQL = """
member_gaps AS (
  SELECT *,
    date_diff('day', CAST(order_ts AS DATE),
      CAST(lead(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS DATE)) AS days_to_next
  FROM member_orders
)
"""


def with_clean(body: str, *extra: str) -> str:
    """``WITH`` the clean sources (and extra CTEs) followed by ``body``."""
    ctes = ",\n".join([CLEAN_SOURCES_SQL.strip(), *[e.strip() for e in extra]])
    return f"WITH {ctes}\n{body}"
