"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

WAREHOUSE_TABLES = ("tenants", "customer_groups", "employees", "stores", "discounts", "products", "customers",
                    "receipts", "receipt_lines", "export_lines", "model_calls", "import_logs")

# Half-away-from-zero rounding for the reference SQL (a few units of a double's
# precision absorb the binary error of decimal ties such as 2.675).
MACROS = """
CREATE OR REPLACE MACRO rh(x, n) AS
  CASE WHEN x IS NULL THEN NULL
       ELSE sign(x) * floor(abs(x::DOUBLE) * pow(10, n) * (1 + 1e-14) + 0.5) / pow(10, n) END;
"""


def duckdb_connection(warehouse: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in WAREHOUSE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{warehouse}/{t}.parquet')")
    con.execute(MACROS)
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
        if v is None:
            return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def compare(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, max_report: int = 5) -> list[str]:
    """Differences between two result sets (empty list when equal as multisets)."""
    problems = []
    if list(spark_pdf.columns) != list(ref_pdf.columns):
        problems.append(f"columns differ: {list(spark_pdf.columns)} vs {list(ref_pdf.columns)}")
        cols = [c for c in spark_pdf.columns if c in ref_pdf.columns]
    else:
        cols = list(spark_pdf.columns)
    if len(spark_pdf) != len(ref_pdf):
        problems.append(f"row count {len(spark_pdf)} vs {len(ref_pdf)}")
    a = sorted(_rows(spark_pdf, cols), key=_key)
    b = sorted(_rows(ref_pdf, cols), key=_key)
    bad = 0
    for x, y in zip(a, b):
        if not all(_close(u, v) for u, v in zip(x, y)):
            bad += 1
            if bad <= max_report:
                diff = {c: (u, v) for c, u, v in zip(cols, x, y) if not _close(u, v)}
                problems.append(f"row differs: {dict(zip(cols, x))} :: {diff}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
