"""Session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution (a join side is broadcast
# only when its measured shuffle output is under the threshold, partitions are
# coalesced, skewed join partitions are split) and UTC. Results do not depend on
# these settings; only speed does.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tillroll") -> SparkSession:
    """A local session for tests and small runs (no web UI).

    On one machine every task sees the same disk, so a fresh temporary folder serves as the
    checkpoint folder unless the Spark settings name one.
    """
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.ui.enabled", "false")
         .config("spark.driver.memory", "8g"))
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not _configured_checkpoint_dir(spark) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-ckpt-"))
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, or the one set on the Spark context.

    Executors write there and read each other's files, so it has to be on storage that they all
    share. A job that needs it stops when neither is set; it never guesses a local folder.
    """
    configured = _configured_checkpoint_dir(spark)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current:
        return current
    raise ValueError("spark.checkpoint.dir is not set: name a folder on storage that the driver and all executors share")


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder for this run alone, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return it read back.

    Cuts the lineage: what is read later does not depend on executors that computed it.
    """
    folder = new_shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return it read back.

    Used where a per-buyer table feeds several passes (tenant quantiles, then the
    join back): its inputs are then scanned and aggregated once, and the lineage
    is cut, so a lost executor recomputes nothing upstream.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
