"""Session settings and shared folders for courierpay jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a courierpay job relies on. Adaptive execution picks join
# algorithms from runtime sizes and splits skewed shuffle partitions;
# times are wall-clock values, so the session zone is pinned.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, app: str = "courierpay") -> SparkSession:
    """A local session for tests and command-line runs.

    On a cluster the session comes from the platform; use ``RECOMMENDED_CONF``.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError("spark.checkpoint.dir is not set; courierpay jobs write "
                           "intermediate tables there")
    return root


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/courierpay/{job}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh scratch folder and read again, for rows that are costly to make and read several times."""
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
