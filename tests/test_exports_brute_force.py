"""Export typing against a line-by-line Python parser over the real export lines."""

import datetime as dt
import os
import re
import uuid
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from tillroll.sources import exports as E
from tillroll.sources.warehouse import Warehouse

FORMATS = ["%d.%m.%Y %H:%M:%S", "%d.%m.%Y", "%Y%m%d%H%M%S", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"]


def typed(v, name):
    if not v or v.lower() in ("null", "неопределено") or v in ("None", "nan"):
        return None
    kind = E.field_kind(name)
    if kind == "uuid":
        try:
            return str(uuid.UUID(v))
        except ValueError:
            return None
    if kind == "timestamp":
        for f in FORMATS:
            try:
                return dt.datetime.strptime(v, f).strftime("%Y-%m-%d %H:%M:%S").rjust(19, "0")
            except ValueError:
                continue
        return None
    if kind in ("money", "percent", "quantity"):
        try:
            d = Decimal(v.replace(",", ".").replace(" ", ""))
        except InvalidOperation:
            return None
        if not d.is_finite():
            return None
        q = d.quantize(Decimal("0.001") if kind == "quantity" else Decimal("0.01"), rounding=ROUND_HALF_UP)
        return None if abs(q) >= Decimal(10) ** 16 else str(q)
    if kind == "int":
        number = re.fullmatch(r"([+-]?)([0-9]*)[.,]?[0-9]*", v.replace(" ", ""))
        return str(int(number[1] + (number[2] or "0"))) if number and re.search("[0-9]", v) else None
    if kind == "bool":
        return "true" if v.lower() in E.TRUE_WORDS else "false"
    return v


def brute_force(rows):
    out = {}
    for r in rows:
        try:
            line = bytes(r.raw).decode("cp1251")
        except UnicodeDecodeError:
            continue
        line = line.strip()
        if not line:
            continue
        parts = line.rstrip(";").split(";")
        for i, name in enumerate(E.LAYOUTS[r.file_name]):
            if name in E.SKIPPED_FIELDS or (r.file_name == "ПродажаЗаголовок.txt" and name == "date"):
                continue
            v = parts[i].strip() if i < len(parts) else ""
            out[(r.tenant_code, r.batch_id, r.file_name, r.line_no, name)] = typed(v, name)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_export_fields(spark, data_dir, folder):
    el = Warehouse(spark, os.path.join(data_dir, folder)).export_lines
    want = brute_force(el.collect())
    got = {(r.tenant_code, r.batch_id, r.file_name, r.line_no, r.field): r.value
           for r in E.parse_export_fields(el).collect()}
    assert got.keys() == want.keys()
    diff = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert diff == [], diff[:10]
