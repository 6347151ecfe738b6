"""Validation of raw order lines: clean lines, rejected lines and input quality reports.

A line is valid when its date text names a real day inside the accepted
years and its quantity text is a finite number above zero. Each rejected line
carries the first test it fails, in this order:

* ``no_date``      -- date null, not ``year/month/day`` text, or not a real day
* ``out_of_range`` -- the year is outside the accepted years
* ``not_a_number`` -- quantity null or not a finite decimal number
* ``not_positive`` -- quantity zero or below (returns land here)

Every report here is one scan and one partially aggregated shuffle; nothing
collects a group's rows, so a hot product or warehouse only adds rows to
map-side partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.parsing import parse_order_date, parse_quantity, round_half_even
from demandcast.session import cut_lineage
from demandcast.sources.tables import ORDER_LINE_COLUMNS

REJECTION_REASONS = ["no_date", "out_of_range", "not_a_number", "not_positive"]
# Ids of repeated lines are broadcast up to this many rows (8 bytes each).
BROADCAST_ROWS = 5_000_000


def _year_in_range(date_col: str, first_year: int, last_year: int) -> Column:
    """Year text within the accepted years.

    A date text only parses when it starts with four year digits, so for a
    parsed day this equals a test of the day's year, at the price of a string
    comparison instead of a second evaluation of the date parser.
    """
    return F.substring(F.col(date_col), 1, 4).between(f"{first_year:04d}", f"{last_year:04d}")


def with_validation(lines: DataFrame, first_year: int = 2012, last_year: int = 2016,
                    date_col: str = "date", quantity_col: str = "order_demand") -> DataFrame:
    """Add ``_order_date``, ``_quantity`` and ``reason`` (null for a valid line)."""
    parsed = lines.withColumns({
        "_order_date": parse_order_date(date_col),
        "_quantity": parse_quantity(quantity_col),
    })
    d, q = F.col("_order_date"), F.col("_quantity")
    reason = (F.when(d.isNull(), F.lit("no_date"))
              .when(~_year_in_range(date_col, first_year, last_year), F.lit("out_of_range"))
              .when(q.isNull(), F.lit("not_a_number"))
              .when(q <= 0, F.lit("not_positive")))
    return parsed.withColumn("reason", reason)


def valid_lines(lines: DataFrame, first_year: int = 2012, last_year: int = 2016) -> DataFrame:
    """Valid lines only, with the parsed day as ``date`` and quantity as ``order_demand``.

    The filter states validity as a conjunction with the cheap tests first
    and refers to each parsed value once: Catalyst copies the parsing
    expressions into the filter it pushes below the projection, so every
    extra reference would parse the text again.
    """
    d = parse_order_date("date")
    q = parse_quantity("order_demand")
    rest = [c for c in lines.columns if c not in ("date", "order_demand")]
    keep = _year_in_range("date", first_year, last_year) & (q > 0) & d.isNotNull()
    return lines.where(keep).select(*rest, d.alias("date"), q.alias("order_demand"))


def clean_order_lines(lines: DataFrame, first_year: int = 2012, last_year: int = 2016) -> DataFrame:
    """Typed valid lines with month, year and weekday (Sunday = 1)."""
    v = valid_lines(lines, first_year, last_year)
    return v.select(
        "line_id", "product_code", "warehouse", "product_category", "date", "order_demand",
        F.month("date").alias("month"), F.year("date").alias("year"),
        F.dayofweek("date").alias("week_day"),
    )


def rejected_order_lines(lines: DataFrame, first_year: int = 2012, last_year: int = 2016) -> DataFrame:
    """Every invalid line with its raw columns unchanged and the first failing ``reason``."""
    checked = with_validation(lines, first_year, last_year)
    return checked.where(F.col("reason").isNotNull()).select(*ORDER_LINE_COLUMNS, "reason")


def rejection_summary(lines: DataFrame, first_year: int = 2012, last_year: int = 2016) -> DataFrame:
    """Lines per warehouse and outcome ('kept' or a rejection reason), with the warehouse share.

    The per-warehouse totals come from a window over the aggregated rows
    (at most five per warehouse), never over raw lines.
    """
    checked = with_validation(lines, first_year, last_year)
    counts = (checked
              .groupBy("warehouse", F.coalesce(F.col("reason"), F.lit("kept")).alias("outcome"))
              .agg(F.count(F.lit(1)).alias("n_lines")))
    total = F.sum("n_lines").over(Window.partitionBy("warehouse"))
    return counts.withColumn("share", round_half_even(F.col("n_lines") / total, 3))


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Line ids delivered more than once, with the number of copies.

    Values come from the copy with the smallest ``loaded_at`` (ties broken by
    the other columns); ``differing`` tells whether the copies disagree in any
    column (compared through 64-bit hashes of the values). Only
    order-independent aggregates are used (count, min, max, min_by), so a
    line id with a huge number of copies is still combined map-side. Lines are
    counted by their ids first; only repeated ones are grouped with their texts.
    """
    value_cols = [c for c in ORDER_LINE_COLUMNS if c != "line_id"]
    repeated = cut_lineage(lines.groupBy(F.col("line_id").alias("repeated")).count().where("count >= 2").select("repeated"))
    if repeated.count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    lines = lines.join(repeated, F.col("line_id").eqNullSafe(F.col("repeated")), "left_semi")
    # Copies are compared through 64-bit hashes of each column, hashed once per
    # row before the aggregate; the partial aggregates then carry fixed-width
    # values instead of every text column twice.
    hashed = lines.select("line_id", *value_cols,
                          *[F.xxhash64(F.col(c)).alias(f"_h_{c}") for c in value_cols])
    earliest = F.min_by(F.struct(*[F.col(c) for c in value_cols]),
                        F.struct(*[F.col(c) for c in ["loaded_at"] + value_cols]))
    aggs = [F.count(F.lit(1)).alias("copies"), earliest.alias("_first")]
    for c in value_cols:
        aggs += [F.min(f"_h_{c}").alias(f"_min_{c}"), F.max(f"_h_{c}").alias(f"_max_{c}"),
                 F.count(c).alias(f"_n_{c}")]
    grouped = hashed.groupBy("line_id").agg(*aggs).where(F.col("copies") >= 2)
    differs = None
    for c in value_cols:
        d = ((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
             | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("copies"))))
        differs = d if differs is None else (differs | d)
    return grouped.select(
        "line_id", "copies",
        *[F.col(f"_first.{c}").alias(c) for c in
          ["warehouse", "date", "order_demand", "loaded_at", "source_file"]],
        F.coalesce(differs, F.lit(False)).alias("differing"),
    )


DELAY_BUCKETS = [(1, "0-1"), (7, "2-7"), (30, "8-30"), (90, "31-90")]


def late_arrival_profile(clean: DataFrame) -> DataFrame:
    """Lines, demand and largest delay per warehouse and delay bucket.

    ``clean`` must carry ``loaded_at`` next to the parsed ``date``; the delay
    is the calendar day of arrival minus the order day.
    """
    delay = F.datediff(F.to_date("loaded_at"), F.col("date"))
    bucket = None
    for limit, label in DELAY_BUCKETS:
        bucket = (F.when(delay <= limit, F.lit(label)) if bucket is None
                  else bucket.when(delay <= limit, F.lit(label)))
    bucket = bucket.otherwise(F.lit("91+"))
    return (clean.withColumns({"delay_days": delay, "bucket": bucket})
            .groupBy("warehouse", "bucket")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("order_demand").alias("demand"),
                 F.max("delay_days").cast("int").alias("max_delay_days")))


def unknown_products(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Product codes of valid lines that the catalog lacks, with their volume.

    Lines are aggregated per code first, so the join only sees one row per
    distinct code; the join strategy is left to adaptive execution since the
    catalog grows with the data.
    """
    per_code = clean.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("order_demand").alias("demand"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    catalog = (products.select("product_code").where(F.col("product_code").isNotNull())
               .distinct().withColumn("_known", F.lit(True)))
    # A left join plus a null test, not an anti join: the optimizer would push an
    # anti join below the aggregate and shuffle every raw line (the hot product's
    # lines into one partition) whenever the catalog is too large to broadcast.
    return (per_code.join(catalog, "product_code", "left")
            .where(F.col("_known").isNull()).drop("_known"))


def category_mismatches(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Valid lines whose category differs from the catalog's, per product and category pair.

    Lines are aggregated per (product, line category) before the join, so the
    join sees one row per distinct pair. A null on one side and a value on the
    other counts as a difference; codes missing from the catalog are left out.
    """
    per_pair = clean.groupBy("product_code", "product_category").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("order_demand").alias("demand"))
    catalog = products.select("product_code", F.col("product_category").alias("catalog_category"))
    joined = per_pair.join(catalog, "product_code", "inner")
    return (joined.where(~F.col("product_category").eqNullSafe(F.col("catalog_category")))
            .select("product_code", F.col("product_category").alias("line_category"),
                    "catalog_category", "n_lines", "demand"))
