"""Structured Streaming: validate arriving order lines, pass clean lines on and
quarantine rejected lines with their reason.

Validation is stateless, so the stream feeds two queries with Spark's Parquet
file sink: one for clean lines (typed as in the batch job) and one for the
rejected lines (raw values and the first failing reason). The file sink
commits each micro-batch in its metadata log, so after a stop and restart
from the checkpoints no row is lost or written twice, and readers of the
folders see committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandcast.operators import cleaning
from demandcast.sources.tables import ORDER_LINE_COLUMNS
from demandcast.streaming.panel_stream import read_landing


def _sink(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_quarantine_stream(spark: SparkSession, landing_glob: str, clean_dir: str,
                            quarantine_dir: str, checkpoint_dir: str, first_year: int = 2012,
                            last_year: int = 2016, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> list[StreamingQuery]:
    """Start the clean-line and quarantine queries; returns both."""
    lines = read_landing(spark, landing_glob, max_files_per_trigger)
    checked = cleaning.with_validation(lines, first_year, last_year)
    clean = checked.where(F.col("reason").isNull()).select(
        "line_id", "product_code", "warehouse", "product_category",
        F.col("_order_date").alias("date"), F.col("_quantity").alias("order_demand"),
        F.month("_order_date").alias("month"), F.year("_order_date").alias("year"),
        F.dayofweek("_order_date").alias("week_day"))
    rejected = checked.where(F.col("reason").isNotNull()).select(*ORDER_LINE_COLUMNS, "reason")
    root = checkpoint_dir.rstrip("/")
    return [_sink(clean, clean_dir, f"{root}/clean", available_now),
            _sink(rejected, quarantine_dir, f"{root}/quarantine", available_now)]


def read_sink(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of a file-sink folder."""
    return spark.read.parquet(table_dir)
