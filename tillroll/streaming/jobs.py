"""Structured Streaming jobs: hourly sales with late-arrival diversion, and
continuous loading of export deliveries.

Both jobs use the same restart-safe shape. Each micro-batch appends its rows to
append-only Parquet logs, tagged with the micro-batch id; the stream's progress
lives in its checkpoint folder. A micro-batch that is replayed after a failure
writes the same rows under the same id, and readers fold the logs keeping one
copy per (micro-batch, row key), so nothing is counted twice and nothing is
ever deleted. The folded result does not depend on how rows were split into
micro-batches, because every per-row decision (on time or late, which delivery
wins) is a pure function of the row and a total order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import ingest as I
from tillroll.sources import exports as E

DEFAULT_LATENESS_HOURS = 48


def _stream(spark: SparkSession, source_dir: str, pattern: str, schema, max_files: int | None) -> DataFrame:
    """The table's files as a stream; ``pattern`` matches single files and folders of part files alike."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(f"{source_dir}/{pattern}")


def _ntz(df: DataFrame) -> DataFrame:
    from pyspark.sql import types as T
    return df.select(*[F.col(f.name).cast("timestamp_ntz").alias(f.name) if isinstance(f.dataType, T.TimestampType)
                       else F.col(f.name) for f in df.schema.fields])


# ------------------------------------------------------------------ hourly sales

def classify_lateness(receipts: DataFrame, lateness_hours: int = DEFAULT_LATENESS_HOURS) -> DataFrame:
    """Adds window_start (clock hour of transaction_date) and on_time:
    loaded_at < window end + lateness."""
    ws = F.date_trunc("hour", F.col("transaction_date")).cast("timestamp_ntz")
    deadline = F.timestamp_add("HOUR", F.lit(1 + lateness_hours), ws)
    return receipts.select("*", ws.alias("window_start"), (F.col("loaded_at") < deadline).alias("on_time"))


def run_hourly_sales(spark: SparkSession, source_dir: str, out_dir: str, *, pattern: str = "receipts*.parquet",
                     lateness_hours: int = DEFAULT_LATENESS_HOURS, max_files_per_trigger: int | None = None,
                     schema=None, available_now: bool = True):
    """Start (or resume) the hourly sales stream from Parquet files in ``source_dir``.

    Writes ``out_dir/partials`` (on-time sums per tenant, hour window and
    micro-batch) and ``out_dir/late`` (late receipts, the side table); progress
    is kept in ``out_dir/checkpoint``. Returns the streaming query.
    """
    if schema is None:
        schema = spark.read.parquet(f"{source_dir}/{pattern}").schema

    def append(batch: DataFrame, batch_id: int) -> None:
        b = classify_lateness(_ntz(batch), lateness_hours).withColumn("micro_batch", F.lit(batch_id))
        (b.filter(~F.col("on_time")).drop("on_time")
         .write.mode("append").parquet(f"{out_dir}/late"))
        (b.filter(F.col("on_time")).groupBy("micro_batch", "tenant_id", "window_start").agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count("customer_id").alias("identified"),
            F.sum("amount").alias("revenue"),
            F.max("loaded_at").alias("max_loaded_at"))
         .write.mode("append").parquet(f"{out_dir}/partials"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        append(batch, batch_id)
        _emit_closed(spark, out_dir, lateness_hours, batch_id)

    # every log has a schema from the start, so that a log that cannot be read is an error
    append(spark.createDataFrame([], schema), -1)
    (spark.createDataFrame([], "tenant_id string, window_start timestamp_ntz, transactions long, identified long, "
                               "revenue decimal(38,2), emitted_in int")
     .write.mode("append").parquet(f"{out_dir}/emitted"))

    w = (_stream(spark, source_dir, pattern, schema, max_files_per_trigger).writeStream
         .foreachBatch(per_batch).option("checkpointLocation", f"{out_dir}/checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _emit_closed(spark: SparkSession, out_dir: str, lateness_hours: int, batch_id: int) -> None:
    """Append windows that can no longer change and were not emitted before.

    Reads only the per-window logs (one row per window and micro-batch). A replayed
    micro-batch emits nothing new, because its windows are already in the table.
    """
    partials = spark.read.parquet(f"{out_dir}/partials").dropDuplicates(["micro_batch", "tenant_id", "window_start"])
    high = partials.agg(F.max("max_loaded_at")).first()[0]
    if high is None:
        return
    deadline = F.timestamp_add("HOUR", F.lit(1 + lateness_hours), F.col("window_start"))
    closed = (partials.filter(deadline <= F.lit(high).cast("timestamp_ntz"))
              .groupBy("tenant_id", "window_start").agg(
                  F.sum("transactions").alias("transactions"), F.sum("identified").alias("identified"),
                  F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))
    done = spark.read.parquet(f"{out_dir}/emitted").select("tenant_id", "window_start")
    closed = closed.join(done, ["tenant_id", "window_start"], "left_anti")
    closed.withColumn("emitted_in", F.lit(batch_id)).write.mode("append").parquet(f"{out_dir}/emitted")


def hourly_sales_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly sales table folded from the stream's logs (replays counted once)."""
    partials = spark.read.parquet(f"{out_dir}/partials").dropDuplicates(["micro_batch", "tenant_id", "window_start"])
    on_time = partials.groupBy("tenant_id", "window_start").agg(
        F.sum("transactions").alias("transactions"), F.sum("identified").alias("identified"),
        F.sum("revenue").alias("revenue"))
    late = (spark.read.parquet(f"{out_dir}/late").dropDuplicates(["micro_batch", "tenant_id", "id"])
            .groupBy("tenant_id", "window_start").agg(F.count(F.lit(1)).alias("late_receipts")))
    j = on_time.join(late, ["tenant_id", "window_start"], "full")
    return j.select("tenant_id", "window_start",
                    F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions"),
                    F.coalesce(F.col("identified"), F.lit(0)).cast("long").alias("identified"),
                    F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                    F.coalesce(F.col("late_receipts"), F.lit(0)).cast("long").alias("late_receipts"))


def closed_windows(spark: SparkSession, out_dir: str, lateness_hours: int = DEFAULT_LATENESS_HOURS) -> DataFrame:
    """Windows that can no longer change: their deadline lies before the latest
    loaded_at the stream has seen (the stream arrives in loaded_at order)."""
    high = spark.read.parquet(f"{out_dir}/partials").agg(F.max("max_loaded_at")).first()[0]
    r = hourly_sales_result(spark, out_dir)
    if high is None:
        return r.limit(0)
    deadline = F.timestamp_add("HOUR", F.lit(1 + lateness_hours), F.col("window_start"))
    return r.filter(deadline <= F.lit(high).cast("timestamp_ntz"))


# ------------------------------------------------------------------ export deliveries

def run_export_ingest(spark: SparkSession, source_dir: str, tenants: DataFrame, out_dir: str, *,
                      pattern: str = "export_lines*.parquet", max_files_per_trigger: int | None = None,
                      schema=None, available_now: bool = True):
    """Start (or resume) loading export deliveries as they land in ``source_dir``.

    Per micro-batch: accepted receipt rows (with their delivery order key) are
    appended to ``out_dir/receipt_log``, rejected lines to ``out_dir/quarantine``
    and one import-log row per delivery file to ``out_dir/import_log``.
    """
    if schema is None:
        schema = spark.read.parquet(f"{source_dir}/{pattern}").schema
    known = tenants.select("code", "id")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lines = _ntz(batch)
        rows = I.receipt_rows(lines, known)
        (rows.withColumn("micro_batch", F.lit(batch_id))
         .write.mode("append").parquet(f"{out_dir}/receipt_log"))
        (E.export_rejects(lines).withColumn("micro_batch", F.lit(batch_id))
         .write.mode("append").parquet(f"{out_dir}/quarantine"))
        (I.import_report(lines, known).withColumn("micro_batch", F.lit(batch_id))
         .withColumn("logged_at", F.current_timestamp().cast("timestamp_ntz"))
         .write.mode("append").parquet(f"{out_dir}/import_log"))

    w = (_stream(spark, source_dir, pattern, schema, max_files_per_trigger).writeStream
         .foreachBatch(per_batch).option("checkpointLocation", f"{out_dir}/checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def ingested_receipts(spark: SparkSession, base_receipts: DataFrame, out_dir: str) -> DataFrame:
    """The receipts table: base receipts upserted with the latest logged row per key.

    The winner is chosen by (exported_at, batch_id, line_no), so a delivery that
    arrives late with an earlier export time never overrides a newer one.
    """
    log = spark.read.parquet(f"{out_dir}/receipt_log").drop("micro_batch").dropDuplicates(
        ["tenant_id", "id", "loaded_at", "batch_id", "line_no"])
    new = I.latest(log.withColumn("exported_at", F.col("loaded_at")), ["id"], I.RECEIPT_COLUMNS).drop(*I.ORDER)
    out = I.upsert(base_receipts, new, ["id"], I.RECEIPT_COLUMNS, [])
    return out.select("tenant_id", "id", *I.RECEIPT_COLUMNS)


def ingest_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per file of every delivery, whatever micro-batches its lines arrived in.

    A replayed micro-batch counts once. A file is 'skipped' only if no micro-batch held a line of it.
    """
    key = ["tenant_code", "batch_id", "file_name"]
    log = spark.read.parquet(f"{out_dir}/import_log").dropDuplicates(["micro_batch", *key])
    counts = ["records_count", "rejected_count", "duplicate_keys"]
    return log.groupBy(*key).agg(
        F.when(F.max(F.col("status") == "error"), "error").when(F.max(F.col("status") == "success"), "success")
        .otherwise("skipped").alias("status"), *[F.sum(c).alias(c) for c in counts])
