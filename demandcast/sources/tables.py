"""Readers for the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw order lines as exported by the warehouses: values stay text until the
# cleaning step decides what they mean.
ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("order_demand", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])

ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINE_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``demand_lines`` table with its declared schema, every value as text."""
    return read_table(spark, data_dir, "demand_lines", ORDER_LINE_SCHEMA)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")


def lineitem_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items as order lines of five regional warehouses.

    The warehouse is the region of the supplier's nation; the order day is the
    ship date written as unpadded ``year/month/day`` text; the quantity is
    written in parentheses for returned items. Line items whose supplier,
    nation or region is missing drop out (inner joins).

    ``nation`` and ``region`` have a fixed size (25 and 5 rows), so they are
    broadcast; the supplier join is left to adaptive execution because the
    supplier table grows with the data.
    """
    lineitem = read_table(spark, data_dir, "lineitem").select(
        "l_suppkey", "l_quantity", "l_returnflag", "l_shipdate")
    supplier = read_table(spark, data_dir, "supplier").select("s_suppkey", "s_nationkey")
    nation = read_table(spark, data_dir, "nation").select("n_nationkey", "n_regionkey")
    region = read_table(spark, data_dir, "region").select("r_regionkey", "r_name")
    geo = nation.join(F.broadcast(region), nation.n_regionkey == region.r_regionkey)
    sup = supplier.join(F.broadcast(geo), supplier.s_nationkey == geo.n_nationkey)
    joined = lineitem.join(sup, lineitem.l_suppkey == sup.s_suppkey)
    ship = F.to_date("l_shipdate")
    qty_text = F.col("l_quantity").cast("string")
    return joined.select(
        F.col("r_name").alias("warehouse"),
        F.concat_ws("/", F.year(ship).cast("string"), F.month(ship).cast("string"),
                    F.dayofmonth(ship).cast("string")).alias("date"),
        F.when(F.col("l_returnflag") == "R", F.concat(F.lit("("), qty_text, F.lit(")")))
         .otherwise(qty_text).alias("order_demand"),
    )
