"""Export files on disk: one folder per tenant, 13 windows-1251 files per delivery.

A tenant's files are in its ``import_path`` or else in ``<base>/<tenant code>``.
Files are read with Spark's text source, which splits large files across tasks
and keeps each line's bytes as they are (no UTF-8 decoding), so the result has
the ``export_lines`` layout and goes through the same decoding and typing. Line
breaks are LF, CRLF or CR, as in universal-newline reading.

Line numbers: rows are ordered by (file, split start, position in split) and
numbered per file with the bucketed row number, so no task holds a whole file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import ordered
from tillroll.sources.exports import LAYOUTS


def tenant_folders(tenants: DataFrame, base_dir: str) -> dict[str, str]:
    """Folder of each tenant code (the tenants table is a small fixed dimension)."""
    rows = tenants.select("code", "import_path").collect()
    return {r.code: (r.import_path or f"{base_dir.rstrip('/')}/{r.code}").rstrip("/") for r in rows}


def _file_name(path_col):
    return F.url_decode(F.element_at(F.split(path_col, "/"), -1))


def _folder(path_col):
    parts = F.split(path_col, "/")
    return F.url_decode(F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/"))


def _code_of_folder(folders: dict[str, str]):
    """Map a folder path (with or without a file: scheme) to its tenant code."""
    m = {}
    for code, folder in folders.items():
        plain = folder.replace("file://", "").replace("file:", "")
        for form in (plain, "file:" + plain, "file://" + plain):
            m[form] = code
    return F.create_map(*[x for k, v in m.items() for x in (F.lit(k), F.lit(v))])


def read_export_files(spark: SparkSession, tenants: DataFrame, base_dir: str, batch_id: int = 1) -> DataFrame:
    """Lines of every expected export file of every tenant, as ``export_lines`` rows.

    exported_at is the file's modification time; line_no counts every physical
    line, blank ones included, from 1.
    """
    folders = tenant_folders(tenants, base_dir)
    parts = []
    for folder in folders.values():
        try:
            parts.append(spark.read.text(f"{folder}/*.txt"))
        except AnalysisException:  # a tenant without a folder or files: nothing delivered
            continue
    if not parts:
        return spark.createDataFrame([], "tenant_code string, file_name string, batch_id bigint, "
                                         "exported_at timestamp_ntz, line_no bigint, raw binary")
    raw = reduce(DataFrame.unionByName, parts)
    raw = raw.select(
        F.col("value").cast("binary").alias("raw"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("exported_at"),
        F.monotonically_increasing_id().alias("_seq"))
    raw = raw.select("*", _file_name(F.col("_path")).alias("file_name"),
                     F.element_at(_code_of_folder(folders), _folder(F.col("_path"))).alias("tenant_code"))
    raw = raw.filter(F.col("file_name").isin(list(LAYOUTS)))
    numbered = ordered.row_number(raw, ["_path"], [("_block", False, True), ("_seq", False, True)], "line_no")
    return numbered.select("tenant_code", "file_name", F.lit(batch_id).cast("long").alias("batch_id"),
                           "exported_at", "line_no", "raw")


def file_inventory(spark: SparkSession, tenants: DataFrame, base_dir: str) -> DataFrame:
    """Per tenant and expected file: exists, size in bytes and modification time
    (file listing only; contents are not read)."""
    folders = tenant_folders(tenants, base_dir)
    names = F.array(*[F.lit(n) for n in LAYOUTS])
    expected = tenants.select(F.col("code").alias("tenant_code")).select(
        "tenant_code", F.explode(names).alias("file_name"))
    listed = []
    for folder in folders.values():
        try:
            listed.append(spark.read.format("binaryFile").load(f"{folder}/*.txt")
                          .select("path", "length", "modificationTime"))
        except AnalysisException:  # a tenant without a folder or files
            continue
    schema = "file_name string, tenant_code string, size_bytes bigint, modified_at timestamp_ntz"
    if listed:
        l0 = reduce(DataFrame.unionByName, listed)
        listing = l0.select(_file_name(F.col("path")).alias("file_name"),
                            F.element_at(_code_of_folder(folders), _folder(F.col("path"))).alias("tenant_code"),
                            F.col("length").alias("size_bytes"),
                            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
    else:
        listing = spark.createDataFrame([], schema)
    j = expected.join(listing, ["tenant_code", "file_name"], "left")
    return j.select("tenant_code", "file_name", F.col("size_bytes").isNotNull().alias("exists"),
                    F.coalesce(F.col("size_bytes"), F.lit(0)).cast("long").alias("size_bytes"), "modified_at")
