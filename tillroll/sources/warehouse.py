"""Warehouse tables: one Parquet dataset per table under a root path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "tenants", "customer_groups", "employees", "stores", "discounts", "products",
    "customers", "receipts", "receipt_lines", "export_lines", "model_calls", "import_logs",
)


class Warehouse:
    """Reads the warehouse tables under ``root`` (``<root>/<table>.parquet``).

    Timestamps are store wall-clock time; they are read as TIMESTAMP_NTZ so that
    no session time zone shifts them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        cols = []
        for f in df.schema.fields:
            if isinstance(f.dataType, T.TimestampType):
                cols.append(F.col(f.name).cast("timestamp_ntz").alias(f.name))
            else:
                cols.append(F.col(f.name))
        return df.select(*cols)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)
