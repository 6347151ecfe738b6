"""Structured Streaming: keep the daily demand panel current from arriving order lines.

Order lines arrive as files in a landing folder. The stream validates them
with the batch rules, sums valid quantities per warehouse and order day in
Spark's state store (update mode, no watermark: a line arriving any number
of days late still updates its own day, and the state holds one row per
warehouse and day, which the calendar bounds), and upserts each micro-batch's
changed days into the panel table.

The table is a change log: micro-batch ``b`` writes the new totals of the
days it changed to a new folder ``batch_id=b/attempt=<id>``. A batch replayed
after a restart writes the same totals again under a new attempt, and
readers take, per day, the total of its latest batch, so replays never change
the result and nothing is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandcast.functions.parsing import round_half_even
from demandcast.operators import cleaning
from demandcast.sources.tables import ORDER_LINE_SCHEMA

KEYS = ["warehouse", "date"]


def read_landing(spark: SparkSession, landing_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order-line files of a landing folder as a stream, with the declared raw schema."""
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_glob)


def _upsert_batch(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        (batch.withColumn("daily_demand", round_half_even(F.col("demand_sum"), 0))
         .write.mode("errorifexists")
         .parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}/attempt={attempt}"))
    return write


def start_daily_panel_stream(spark: SparkSession, landing_glob: str, table_dir: str,
                             checkpoint_dir: str, first_year: int = 2012, last_year: int = 2016,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start the panel stream; with ``available_now`` it stops after the files present."""
    lines = read_landing(spark, landing_glob, max_files_per_trigger)
    valid = cleaning.valid_lines(lines, first_year, last_year)
    totals = valid.groupBy(*KEYS).agg(F.sum("order_demand").alias("demand_sum"),
                                      F.count(F.lit(1)).alias("n_lines"))
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(_upsert_batch(table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_panel_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current panel: per warehouse and day, the total of its latest micro-batch."""
    log = spark.read.parquet(table_dir)
    # Replayed attempts of one batch carry the same totals, so any of them will do.
    latest = log.groupBy(*KEYS).agg(F.max_by("daily_demand", "batch_id").alias("daily_demand"))
    return latest.select("warehouse", "date", "daily_demand")
