"""Load export deliveries into warehouse tables, each delivery once.

A load writes every table to a new folder in the layout that ``Warehouse`` reads, so the folder of one
load is where the next one starts. Nothing is overwritten: a load that stops is run again into another folder and
gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import ingest as I
from tillroll.sources import exports as E

APPLIED = "applied_deliveries"
_CREATED = {
    "managers": "tenant_id string, id string, code string, name string",
    "customer_identifiers": "tenant_id string, customer_id string, identifier string",
    "bonus_movements": "tenant_id string, customer_id string, transaction_id string, amount decimal(18,2), movement_type string, movement_date timestamp_ntz",
    "bonus_balances": "tenant_id string, customer_id string, balance decimal(18,2), updated_at timestamp_ntz",
}


def first_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The tables that only exports fill, without rows."""
    return {name: spark.createDataFrame([], schema) for name, schema in _CREATED.items()}


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables to a new folder, as ``Warehouse`` reads them, and return them read back."""
    found = {}
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
        found[name] = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}.parquet")
    return found


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def new_lines(export_lines: DataFrame, applied: DataFrame | None) -> DataFrame:
    """The lines of deliveries that no earlier load has applied."""
    return export_lines if applied is None else export_lines.join(applied, ["tenant_code", "batch_id"], "left_anti")


def load_exports(spark: SparkSession, export_lines: DataFrame, current: dict[str, DataFrame], folder: str) -> DataFrame:
    """Apply all new deliveries to the ``current`` tables, write the results to ``folder``, and return the report.

    ``current`` holds the tables by name; those that a first load creates may be absent. A table that
    cannot be loaded keeps its rows, its files are reported as errors, and the others go on. A ``folder``
    that already holds one of the tables stops the load before it writes anything.
    """
    tenants = current["tenants"]
    lines = new_lines(export_lines, current.get(APPLIED))
    old = first_tables(spark) | current

    def appended(name: str, rows: Callable) -> Callable[[], DataFrame]:
        return lambda: old[name].unionByName(rows(lines, tenants).select(*old[name].columns))

    def balances() -> DataFrame:
        new = I.bonus_balances_from_exports(lines, tenants)
        return I.upsert(old["bonus_balances"], new, ["customer_id"], ["balance", "updated_at"], [])

    steps: dict[str, tuple[list[str], Callable[[], DataFrame]]] = {
        kind: ([file], lambda kind=kind: I.merge_dimension(kind, old[kind], lines, tenants)) for kind, file in I.DIMENSION_KINDS.items()
    }
    steps |= {
        "customers": (["Клиенты.txt"], lambda: I.merge_customer_exports(lines, tenants, old["customers"])),
        "receipts": (["ПродажаЗаголовок.txt"], lambda: I.merge_receipt_exports(lines, tenants, old["receipts"])),
        "receipt_lines": (["ПродажаСтроки.txt"], lambda: I.append_line_exports(lines, tenants, old["receipt_lines"])),
        "customer_identifiers": (["Идентификаторы.txt"], appended("customer_identifiers", I.card_identifiers_from_exports)),
        "bonus_movements": (["НачисленныеБонусы.txt", "СписанныеБонусы.txt"], appended("bonus_movements", I.bonus_ledger_from_exports)),
        "bonus_balances": (["ОстаткиНаБонусномСчете.txt"], balances),
    }
    for name in steps:
        if _exists(spark, f"{folder}/{name}.parquet"):
            raise FileExistsError(f"{folder}/{name}.parquet")
    failed: list[tuple[str, str]] = []
    for name, (files, build) in steps.items():
        try:
            write_tables({name: build()}, folder)
        except (PySparkException, Py4JJavaError) as error:
            if isinstance(error, PySparkException) and error.getCondition() == "PATH_ALREADY_EXISTS":
                raise  # the table is not this load's own
            failed += [(file, str(error)[:1000]) for file in files]
            old[name].write.mode("overwrite").parquet(f"{folder}/{name}.parquet")  # what this load has left half written
    problems = spark.createDataFrame(failed, "file_name string, problem string")
    report = I.import_report(lines, tenants).join(problems, "file_name", "left")
    broken = F.col("problem").isNotNull() & (F.col("status") == "success")
    counts = [F.when(broken, 0).otherwise(F.col(c)).cast("long").alias(c) for c in ("records_count", "rejected_count", "duplicate_keys")]
    report = report.select("tenant_code", "batch_id", "file_name", F.when(broken, "error").otherwise(F.col("status")).alias("status"), *counts, "problem")
    report = write_tables({"import_report": report}, folder)["import_report"]
    now = F.current_timestamp().cast("timestamp_ntz")
    log = (report.where("status <> 'skipped'").join(tenants.select(F.col("code").alias("tenant_code"), F.col("id").alias("tenant_id")), "tenant_code", "left")
           .select("tenant_id", "file_name", F.col("records_count").cast("int").alias("records_count"), "status",
                   F.when(F.col("status") == "error", F.coalesce("problem", F.lit("unknown tenant code"))).alias("error_message"),
                   now.alias("started_at"), now.alias("finished_at")))
    applied = lines.select("tenant_code", "batch_id").distinct()
    write_tables({
        "tenants": tenants, "quarantine": E.export_rejects(lines), "import_logs": current["import_logs"].unionByName(log),
        APPLIED: applied if APPLIED not in current else current[APPLIED].unionByName(applied),
    }, folder)
    return report.drop("problem")
