"""Input-quality jobs over the raw order lines of a data folder.

Each job takes ``(spark, data_dir)`` and returns one DataFrame. Jobs that
keep their result as a table also take ``out_dir``; without it the table goes
to a new folder below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import cleaning
from demandcast.session import new_output_dir, write_table
from demandcast.sources.tables import read_order_lines, read_products

# Reference SQL (DuckDB, over views named like the tables) for the validity
# rules: the parsed day, the parsed quantity and the first failing test.
CHECKED_LINES_SQL = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '\d{4}/\d{1,2}/\d{1,2}')
         THEN CAST(try_strptime(date, '%Y/%m/%d') AS DATE) END AS _d,
    regexp_replace(replace(replace(order_demand, '(', '-'), ')', ''), '^\s+|\s+$', '', 'g') AS _qt
  FROM demand_lines
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(_qt, '[+-]?(\d+\.?\d*|\.\d+)')
                 THEN try_cast(_qt AS DOUBLE) END AS _q0
  FROM parsed
), valued AS (
  SELECT *, CASE WHEN isfinite(_q0) THEN _q0 END AS _q FROM typed
)
SELECT *,
  CASE WHEN _d IS NULL THEN 'no_date'
       WHEN _d < DATE '2012-01-01' OR _d >= DATE '2017-01-01' THEN 'out_of_range'
       WHEN _q IS NULL THEN 'not_a_number'
       WHEN _q <= 0 THEN 'not_positive' END AS reason
FROM valued
"""

CLEAN_ORDER_LINES_SQL = f"""
SELECT line_id, product_code, warehouse, product_category, _d AS date, _q AS order_demand,
       CAST(month(_d) AS INTEGER) AS month, CAST(year(_d) AS INTEGER) AS year,
       CAST(dayofweek(_d) + 1 AS INTEGER) AS week_day
FROM ({CHECKED_LINES_SQL}) WHERE reason IS NULL
"""

REJECTED_LINES_SQL = f"""
SELECT line_id, product_code, warehouse, product_category, date, order_demand, loaded_at,
       source_file, reason
FROM ({CHECKED_LINES_SQL}) WHERE reason IS NOT NULL
"""

REJECTION_SUMMARY_SQL = f"""
WITH c AS (
  SELECT warehouse, coalesce(reason, 'kept') AS outcome, count(*)::BIGINT AS n_lines
  FROM ({CHECKED_LINES_SQL}) GROUP BY ALL
)
SELECT warehouse, outcome, n_lines,
       round_even(n_lines / sum(n_lines) OVER (PARTITION BY warehouse) * 1000, 0) / 1000 AS share
FROM c
"""

DUPLICATE_DELIVERIES_SQL = r"""
WITH g AS (
  SELECT line_id, count(*)::BIGINT AS copies,
         arg_min(struct_pack(warehouse, date, order_demand, loaded_at, source_file),
                 struct_pack(loaded_at, product_code, warehouse, product_category, date,
                             order_demand, source_file)) AS f,
         count(DISTINCT struct_pack(product_code, warehouse, product_category, date,
                                    order_demand, loaded_at, source_file)) > 1 AS differing
  FROM demand_lines GROUP BY line_id HAVING count(*) >= 2
)
SELECT line_id, copies, f.warehouse AS warehouse, f.date AS date, f.order_demand AS order_demand,
       f.loaded_at AS loaded_at, f.source_file AS source_file, differing
FROM g
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH k AS (
  SELECT warehouse, _q AS q, datediff('day', _d, CAST(loaded_at AS DATE)) AS delay
  FROM ({CHECKED_LINES_SQL}) WHERE reason IS NULL
)
SELECT warehouse,
       CASE WHEN delay <= 1 THEN '0-1' WHEN delay <= 7 THEN '2-7' WHEN delay <= 30 THEN '8-30'
            WHEN delay <= 90 THEN '31-90' ELSE '91+' END AS bucket,
       count(*)::BIGINT AS n_lines, sum(q) AS demand, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM k GROUP BY ALL
"""

UNKNOWN_PRODUCTS_SQL = f"""
SELECT product_code, count(*)::BIGINT AS n_lines, sum(_q) AS demand,
       min(_d) AS first_date, max(_d) AS last_date
FROM ({CHECKED_LINES_SQL}) c
WHERE reason IS NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_code = c.product_code)
GROUP BY product_code
"""

CATEGORY_MISMATCH_SQL = f"""
SELECT c.product_code, c.product_category AS line_category, p.product_category AS catalog_category,
       count(*)::BIGINT AS n_lines, sum(c._q) AS demand
FROM ({CHECKED_LINES_SQL}) c JOIN products p ON c.product_code = p.product_code
WHERE c.reason IS NULL AND c.product_category IS DISTINCT FROM p.product_category
GROUP BY ALL
"""


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid order lines of 2012 to 2016 with month, year and weekday."""
    return cleaning.clean_order_lines(read_order_lines(spark, data_dir))


def rejected_lines_quarantine(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Write every line the daily panel ignores, with its first failing reason, to a quarantine table."""
    rejected = cleaning.rejected_order_lines(read_order_lines(spark, data_dir))
    return write_table(rejected, new_output_dir(spark, "quarantine", out_dir))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and rejected lines per warehouse and reason, with the warehouse share."""
    return cleaning.rejection_summary(read_order_lines(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line ids delivered more than once, with the number of copies."""
    return cleaning.duplicate_deliveries(read_order_lines(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay buckets between order day and arrival, per warehouse."""
    valid = cleaning.valid_lines(read_order_lines(spark, data_dir))
    return cleaning.late_arrival_profile(valid)


def unknown_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes of valid lines that the catalog does not know, with their volume."""
    clean = cleaning.clean_order_lines(read_order_lines(spark, data_dir))
    return cleaning.unknown_products(clean, read_products(spark, data_dir))



def category_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose category differs from the product catalog's, per product and category."""
    clean = cleaning.clean_order_lines(read_order_lines(spark, data_dir))
    return cleaning.category_mismatches(clean, read_products(spark, data_dir))
