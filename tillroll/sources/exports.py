"""Accounting export files: layouts, decoding and field typing.

Exports are semicolon-separated text in windows-1251 without header or quoting,
one file per kind and delivery. They arrive here as rows of raw line bytes
(``export_lines``: tenant_code, file_name, batch_id, exported_at, line_no, raw),
so decoding and typing are one projection over that table: no row passes
through Python.

Decoding reads the bytes as ISO-8859-1 (one character per byte) and maps the
128 upper bytes to their windows-1251 characters with ``translate``. A byte the
code page leaves undefined makes the line undecodable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field layouts of the 13 export files, in file order. Fields ending in _dup,
# and the receipts' "date", are exported but not loaded.
LAYOUTS: dict[str, list[str]] = {
    "Менеджеры.txt": ["id", "name"],
    "Клиенты.txt": ["id", "name", "accumulated_amount", "accumulated_amount_dup",
                    "birth_date", "is_active", "last_updated", "group_id"],
    "ГруппыКлиентов.txt": ["id", "name"],
    "Сотрудники.txt": ["id", "name"],
    "ТорговыеТочки.txt": ["id", "name", "manager_id"],
    "Номенклатура.txt": ["id", "name"],
    "Скидки.txt": ["id", "name"],
    "Идентификаторы.txt": ["customer_id", "identifier"],
    "ПродажаЗаголовок.txt": ["full_date", "date", "hour", "store_id", "amount",
                             "amount_before_discount", "employee_id", "customer_id",
                             "discount_percent", "id", "duration"],
    "ПродажаСтроки.txt": ["transaction_id", "product_id", "quantity",
                          "price_before_discount", "price", "discount_id"],
    "НачисленныеБонусы.txt": ["customer_id", "transaction_id", "amount", "date"],
    "СписанныеБонусы.txt": ["customer_id", "transaction_id", "amount", "date"],
    "ОстаткиНаБонусномСчете.txt": ["customer_id", "balance"],
}

# Target table of each file.
TARGETS = {
    "Менеджеры.txt": "managers",
    "Клиенты.txt": "customers",
    "ГруппыКлиентов.txt": "customer_groups",
    "Сотрудники.txt": "employees",
    "ТорговыеТочки.txt": "stores",
    "Номенклатура.txt": "products",
    "Скидки.txt": "discounts",
    "Идентификаторы.txt": "customer_identifiers",
    "ПродажаЗаголовок.txt": "transactions",
    "ПродажаСтроки.txt": "transaction_items",
    "НачисленныеБонусы.txt": "bonus_accruals",
    "СписанныеБонусы.txt": "bonus_redemptions",
    "ОстаткиНаБонусномСчете.txt": "bonus_balances",
}
FILE_OF = {v: k for k, v in TARGETS.items()}

# Fields that must be non-NULL for a row to load.
REQUIRED = {
    "Менеджеры.txt": ["id"], "Клиенты.txt": ["id"], "ГруппыКлиентов.txt": ["id"],
    "Сотрудники.txt": ["id"], "ТорговыеТочки.txt": ["id"], "Номенклатура.txt": ["id"],
    "Скидки.txt": ["id"],
    "Идентификаторы.txt": ["customer_id", "identifier"],
    "ПродажаЗаголовок.txt": ["full_date", "id"],
    "ПродажаСтроки.txt": ["transaction_id", "product_id"],
    "НачисленныеБонусы.txt": ["customer_id"], "СписанныеБонусы.txt": ["customer_id"],
    "ОстаткиНаБонусномСчете.txt": ["customer_id"],
}

# Upsert key of each file (None: rows are appended).
KEYS = {f: ["id"] for f in ("Менеджеры.txt", "Клиенты.txt", "ГруппыКлиентов.txt", "Сотрудники.txt",
                            "ТорговыеТочки.txt", "Номенклатура.txt", "Скидки.txt", "ПродажаЗаголовок.txt")}
KEYS["ОстаткиНаБонусномСчете.txt"] = ["customer_id"]

DIMENSION_FILES = ["ГруппыКлиентов.txt", "Менеджеры.txt", "Сотрудники.txt", "ТорговыеТочки.txt",
                   "Номенклатура.txt", "Скидки.txt"]

MONEY_FIELDS = {"amount", "balance", "price", "accumulated_amount", "amount_before_discount",
                "price_before_discount"}
QUANTITY_FIELDS = {"quantity"}
PERCENT_FIELDS = {"discount_percent"}
INT_FIELDS = {"hour", "duration"}
BOOL_FIELDS = {"is_active"}
TRUE_WORDS = ["да", "истина", "true", "1", "yes"]
NULL_WORDS_ANY_CASE = ["null", "неопределено"]
NULL_WORDS_EXACT = ["None", "nan"]
DATE_PATTERNS = ["d.M.yyyy H:m:s", "d.M.yyyy", "yyyyMMddHHmmss", "yyyy-M-d H:m:s", "yyyy-M-d"]
SKIPPED_FIELDS = {"accumulated_amount_dup"}


def _code_page_tables() -> tuple[str, str, str]:
    """(upper Latin-1 characters, their windows-1251 characters, undefined ones)."""
    src, dst, undefined = [], [], []
    for b in range(128, 256):
        try:
            ch = bytes([b]).decode("cp1251")
        except UnicodeDecodeError:
            undefined.append(chr(b))
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst), "".join(undefined)


_LATIN_HIGH, _CP1251_HIGH, _UNDEFINED = _code_page_tables()

# White space as str.strip() sees it (Unicode White_Space plus ASCII separators).
_WS = ("\\t\\n\\x{0B}\\f\\r\\x{1C}\\x{1D}\\x{1E}\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
       "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}")
_STRIP = f"^[{_WS}]+|[{_WS}]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, _STRIP, "")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the input has fewer
    splits than cores (a few large row groups), because decoding and typing are
    CPU-bound per row. Large inputs already have enough splits and pass as is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def decode_lines(export_lines: DataFrame, deal: bool = False) -> DataFrame:
    """Decode and split each export line.

    Adds: ``text`` (decoded, NULL when undecodable), ``undecodable``, ``blank``
    (empty after stripping white space) and ``parts`` (fields after removing
    trailing ';').

    ``deal`` deals the lines out one by one, for lines that are stored by file: there
    the many lines of the largest files are read by one task.
    """
    # Each step is its own projection, so the decoded text is computed once and
    # later expressions refer to columns instead of repeating the decoding.
    d = export_lines.repartition("tenant_code", "batch_id", "file_name", "line_no") if deal else spread(export_lines)
    d = d.select("*", F.decode(F.col("raw"), "ISO-8859-1").alias("_latin"))
    undecodable = F.lit(False)
    for ch in _UNDEFINED:
        undecodable = undecodable | (F.instr(F.col("_latin"), ch) > 0)
    d = d.select("*", undecodable.alias("undecodable"))
    d = d.select("*", F.when(~F.col("undecodable"), F.translate(F.col("_latin"), _LATIN_HIGH, _CP1251_HIGH))
                 .alias("text")).drop("_latin")
    d = d.select("*", strip_ws(F.col("text")).alias("_stripped"))
    return d.select(
        *[c for c in d.columns if c != "_stripped"],
        F.coalesce(F.col("_stripped") == F.lit(""), F.lit(False)).alias("blank"),
        F.split(F.regexp_replace(F.col("_stripped"), ";+$", ""), ";", -1).alias("parts"))


_NULL_WORD_MAX = max(len(w) for w in NULL_WORDS_ANY_CASE)
_CANONICAL_UUID = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def _is_null_token(v: Column) -> Column:
    short = F.when(F.length(v) <= _NULL_WORD_MAX, F.lower(v))
    return v.isNull() | (v == "") | F.coalesce(short.isin(NULL_WORDS_ANY_CASE), F.lit(False)) | \
        v.isin(NULL_WORDS_EXACT)


def _uuid(v: Column) -> Column:
    """Canonical lower-case hyphenated UUID, or NULL. Braces, upper case, missing
    hyphens and a urn prefix are accepted; canonical input passes straight through."""
    return F.when(v.rlike(_CANONICAL_UUID), v).otherwise(_uuid_slow(v))


def _uuid_slow(v: Column) -> Column:
    h = F.regexp_replace(F.regexp_replace(v, "urn:|uuid:", ""), "^[{}]+|[{}]+$", "")
    h = F.lower(F.regexp_replace(h, "-", ""))
    canon = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                        F.substring(h, 17, 4), F.substring(h, 21, 12))
    return F.when(h.rlike("^[0-9a-f]{32}$"), canon)


def _timestamp(v: Column) -> Column:
    """The first of the five patterns that parses ``v``.

    The patterns' shapes are disjoint (dots, 14 digits, or dashes; with or without
    a time part), so the shape selects the only pattern that can match and each
    value is parsed once. It is read as UTC and counted from the epoch, so that no
    session time zone, and none of its daylight-saving gaps, can shift it.
    """
    def parse(p):
        return F.try_to_timestamp(F.concat(v, F.lit(" UTC")), F.lit(p + " VV"))

    has_time = F.instr(v, " ") > 0
    ts = (F.when(F.instr(v, ".") > 0, F.when(has_time, parse(DATE_PATTERNS[0])).otherwise(parse(DATE_PATTERNS[1])))
          .when(v.rlike("^[0-9]{14}$"), parse(DATE_PATTERNS[2]))
          .when(F.instr(v, "-") > 0, F.when(has_time, parse(DATE_PATTERNS[3])).otherwise(parse(DATE_PATTERNS[4]))))
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01").cast("timestamp_ntz"))


def _number_text(v: Column) -> Column:
    t = F.regexp_replace(F.regexp_replace(v, ",", "."), " ", "")
    return F.when(t.rlike(_NUMBER), t)


def _whole(v: Column) -> Column:
    """A number without what follows its point, of up to 38 digits."""
    t = _number_text(v)
    digits = F.concat(F.regexp_extract(t, "^([+-]?)([0-9]*)", 1), F.lit("0"), F.regexp_extract(t, "^([+-]?)([0-9]*)", 2))
    power = t.try_cast("decimal(38,10)")
    return F.when(t.rlike("[eE]"), F.signum(power).cast("decimal(38,0)") * F.floor(F.abs(power))).otherwise(digits.try_cast("decimal(38,0)"))


def _int(v: Column) -> Column:
    """A whole number for table columns, which hold four bytes; larger ones become NULL."""
    return _whole(v).try_cast("int")


def field_kind(name: str) -> str:
    if name == "id" or name.endswith("_id"):
        return "uuid"
    if "date" in name.lower():
        return "timestamp"
    if name in MONEY_FIELDS:
        return "money"
    if name in QUANTITY_FIELDS:
        return "quantity"
    if name in PERCENT_FIELDS:
        return "percent"
    if name in INT_FIELDS:
        return "int"
    if name in BOOL_FIELDS:
        return "bool"
    return "text"


def clean(raw: Column) -> Column:
    """A stripped field with the NULL tokens turned into NULL."""
    return F.when(~_is_null_token(raw), raw)


def typed_value(raw: Column, name: str, *, percent_precision: int = 18) -> Column:
    """Type one stripped field by its name; invalid values become NULL."""
    return typed_clean(clean(raw), name, percent_precision=percent_precision)


def typed_clean(v: Column, name: str, *, percent_precision: int = 18) -> Column:
    """Type a cleaned field (NULL tokens already NULL) by its name."""
    kind = field_kind(name)
    if kind == "uuid":
        return _uuid(v)
    if kind == "timestamp":
        return _timestamp(v)
    if kind == "money":
        return _number_text(v).try_cast("decimal(18,2)")
    if kind == "quantity":
        return _number_text(v).try_cast("decimal(18,3)")
    if kind == "percent":
        return _number_text(v).try_cast(f"decimal({percent_precision},2)")
    if kind == "int":
        return _int(v)
    if kind == "bool":
        return F.when(v.isNotNull(), F.lower(v).isin(TRUE_WORDS))
    return v


def field_at(i: int) -> Column:
    """The i-th field (0-based) of ``parts``, stripped; NULL when the row is short."""
    return strip_ws(F.get(F.col("parts"), i))


def typed_file(decoded: DataFrame, file_name: str, *, percent_precision: int = 5) -> DataFrame:
    """Rows of one export file with typed columns named by its layout.

    Keeps tenant_code, batch_id, exported_at, line_no, plus ``accepted``
    (decodable, non-blank and all required fields present) and ``missing``
    (the NULL required fields, joined by ',').
    """
    layout = [(i, n) for i, n in enumerate(LAYOUTS[file_name]) if n not in SKIPPED_FIELDS]
    keep = ["tenant_code", "file_name", "batch_id", "exported_at", "line_no", "undecodable", "blank"]
    d = decoded.filter(F.col("file_name") == F.lit(file_name))
    d = d.select(*keep, *[field_at(i).alias(f"_s{i}") for i, _ in layout])
    d = d.select(*keep, *[clean(F.col(f"_s{i}")).alias(f"_v{i}") for i, _ in layout])
    t = d.select(*keep, *[typed_clean(F.col(f"_v{i}"), n, percent_precision=percent_precision).alias(n)
                          for i, n in layout])
    req = REQUIRED[file_name]
    missing = F.concat_ws(",", *[F.when(F.col(r).isNull(), F.lit(r)) for r in req])
    ok = ~F.col("undecodable") & ~F.col("blank")
    for r in req:
        ok = ok & F.col(r).isNotNull()
    # Generated by a one-row inline, so filters on ``accepted`` are not pushed below
    # it (they would copy every typing expression into the filter).
    flags = F.struct(ok.alias("accepted"), F.when(missing != "", missing).alias("missing"))
    return t.select("*", F.inline(F.array(flags)))


def _literal_map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def _typed_text(v: Column, kind: Column) -> Column:
    """A cleaned value typed by its field kind and rendered as text (one CASE for every layout)."""
    return (F.when(kind == "uuid", _uuid(v))
            .when(kind == "timestamp", F.date_format(_timestamp(v), "yyyy-MM-dd HH:mm:ss"))
            .when(kind == "money", _number_text(v).try_cast("decimal(18,2)").cast("string"))
            .when(kind == "percent", _number_text(v).try_cast("decimal(18,2)").cast("string"))
            .when(kind == "quantity", _number_text(v).try_cast("decimal(18,3)").cast("string"))
            .when(kind == "int", _whole(v).cast("string"))
            .when(kind == "bool", F.when(v.isNotNull(), F.lower(v).isin(TRUE_WORDS)).cast("string"))
            .otherwise(v))


def parse_export_fields(export_lines: DataFrame) -> DataFrame:
    """Long form: one row per decodable non-blank line and loaded layout field, value as text.

    The layout of each line is looked up in a literal map by file name and its
    fields are exploded by position, so one projection types all 13 layouts.
    """
    loaded = {f: [n for n in cols if n not in SKIPPED_FIELDS and not (f == "ПродажаЗаголовок.txt" and n == "date")]
              for f, cols in LAYOUTS.items()}
    positions = {f: [LAYOUTS[f].index(n) for n in names] for f, names in loaded.items()}
    kinds = {n: field_kind(n) for cols in LAYOUTS.values() for n in cols}
    layout = F.create_map(*[x for f in LAYOUTS for x in (
        F.lit(f), F.arrays_zip(F.array(*[F.lit(n) for n in loaded[f]]).alias("field"),
                               F.array(*[F.lit(i) for i in positions[f]]).alias("pos")))])
    d = decode_lines(export_lines).filter(~F.col("undecodable") & ~F.col("blank"))
    e = d.select("tenant_code", "batch_id", "file_name", "line_no", "parts",
                 F.explode(F.element_at(layout, F.col("file_name"))).alias("f"))
    keys = ["tenant_code", "batch_id", "file_name", "line_no"]
    e = e.select(*keys, F.col("f.field").alias("field"), strip_ws(F.get(F.col("parts"), F.col("f.pos"))).alias("_s"))
    e = e.select(*keys, "field", clean(F.col("_s")).alias("_v"),
                 F.element_at(_literal_map(kinds), F.col("field")).alias("_kind"))
    return e.select(*keys, "field", _typed_text(F.col("_v"), F.col("_kind")).alias("value"))


def _is_missing(v: Column, kind: Column) -> Column:
    """True when a cleaned field types to NULL under its kind (uuid, timestamp or text)."""
    return (F.when(kind == "uuid", _uuid(v).isNull())
            .when(kind == "timestamp", _timestamp(v).isNull())
            .otherwise(v.isNull()))


def with_missing(decoded: DataFrame) -> DataFrame:
    """Adds ``missing``: the NULL required fields of each decodable line, joined by ','
    ('' when none; NULL for undecodable lines).

    A file has at most two required fields; their names, positions and kinds come
    from literal maps keyed by file name, so one small projection checks every
    layout, in layers that each compute a value once."""
    cols = decoded.columns
    slots = []
    for k in range(2):
        entries = {f: names[k] for f, names in REQUIRED.items() if len(names) > k}
        slots.append((
            _literal_map(entries),
            _literal_map({f: LAYOUTS[f].index(n) for f, n in entries.items()}),
            _literal_map({f: field_kind(n) for f, n in entries.items()})))
    fn = F.col("file_name")
    d = decoded.select(*cols, *[x for k, (names, pos, kinds) in enumerate(slots) for x in (
        F.element_at(names, fn).alias(f"_rn{k}"), F.element_at(kinds, fn).alias(f"_rk{k}"),
        strip_ws(F.get(F.col("parts"), F.element_at(pos, fn))).alias(f"_rs{k}"))])
    d = d.select("*", *[clean(F.col(f"_rs{k}")).alias(f"_rv{k}") for k in range(2)])
    flags = [F.when(F.col(f"_rn{k}").isNotNull() & _is_missing(F.col(f"_rv{k}"), F.col(f"_rk{k}")), F.col(f"_rn{k}"))
             for k in range(2)]
    # A one-element explode: filters on ``missing`` cannot be pushed below a
    # generator, so the check is evaluated once instead of being copied into them.
    missing = F.when(~F.col("undecodable"), F.concat_ws(",", *flags))
    return d.select(*cols, F.explode(F.array(missing)).alias("missing"))


def export_rejects(export_lines: DataFrame, deal: bool = False) -> DataFrame:
    """Non-blank lines that cannot load: 'undecodable', else 'missing_key' with the fields."""
    d = with_missing(decode_lines(export_lines, deal).filter(F.col("undecodable") | ~F.col("blank")))
    r = d.filter(F.col("undecodable") | (F.col("missing") != ""))
    return r.select("tenant_code", "batch_id", "file_name", "line_no",
                    F.when(F.col("undecodable"), F.lit("undecodable")).otherwise(F.lit("missing_key")).alias("reason"),
                    F.col("missing").alias("missing_fields"))


def export_inventory(export_lines: DataFrame) -> DataFrame:
    """Per delivery and expected file: presence, line count, byte size and time."""
    names = F.array(*[F.lit(f) for f in LAYOUTS])
    columns = F.create_map(*[x for f, cols in LAYOUTS.items() for x in (F.lit(f), F.lit(",".join(cols)))])
    deliveries = (export_lines.groupBy("tenant_code", "batch_id")
                  .agg(F.max("exported_at").alias("delivered_at"))
                  .select("tenant_code", "batch_id", F.explode(names).alias("file_name")))
    files = (export_lines.groupBy("tenant_code", "batch_id", "file_name")
             .agg(F.count(F.lit(1)).alias("line_count"),
                  F.sum(F.octet_length("raw") + 1).alias("size_bytes"),
                  F.max("exported_at").alias("modified_at")))
    j = deliveries.join(files, ["tenant_code", "batch_id", "file_name"], "left")
    present = F.col("line_count").isNotNull()
    return j.select("tenant_code", "batch_id", "file_name", present.alias("present"),
                    F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
                    F.coalesce(F.col("size_bytes"), F.lit(0)).cast("long").alias("size_bytes"),
                    F.when(present, F.col("modified_at")).alias("modified_at"),
                    F.element_at(columns, F.col("file_name")).alias("columns"))
