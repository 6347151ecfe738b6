"""Session helpers: building a session, output folders and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "demandcast",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Get or create a session with the settings the library relies on.

    Adaptive execution stays on so that shuffle partition counts and join
    strategies are re-planned from runtime sizes. ``checkpoint_dir`` is only
    applied when the cluster does not already name one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names for checkpoints and job tables."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder that all "
            "executors share, or pass an explicit output folder.")
    return root


def new_output_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A fresh folder for a job's table, unique per call.

    With ``out_dir`` given the table goes there; otherwise it goes to a new
    folder below the session's checkpoint folder.
    """
    if out_dir:
        return out_dir
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/demandcast/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used before a table is read more than once (a scalar cutoff and then the
    rows, or many model fits), so that it is computed once and a lost
    executor re-reads the table instead of recomputing the raw scan. Unlike
    an eager ``checkpoint()``, which runs the plan once to count and again to
    write, the plan runs once; the read-back keeps column pruning.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, "lineage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
