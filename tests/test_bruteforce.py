"""Queries without reference SQL, checked against plain-Python versions on the same rows."""

from __future__ import annotations

import csv
import json
import re

import pytest

from helpers import data_dir
from quarry.plans import profiles
from quarry.sources.files import read_parquet_table

KEYS = ["rowID", "id", "title", "year", "age", "IMDb", "RottenTomatoes", "isNetflix", "isHulu", "isPrimeVideo"]
COLUMNS = ["rowid", "id", "title", "year", "age", "imdb", "rottentomatoes", "isnetflix", "ishulu", "isprimevideo"]


def _fields(line: str):
    """The CSV fields of one raw line, or None for a header or empty line."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return None
    return next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True))


def _data_lines(rows):
    for r in rows:
        if r.line_no == 1:
            continue
        fields = _fields(r.line)
        if fields is not None:
            yield r, fields


@pytest.mark.parametrize("table", ["odi_matches", "book_users", "shop_orders", "show_messages"])
def test_column_null_profile(spark, table):
    df = read_parquet_table(spark, data_dir("odd"), table)
    got = {r.column_name: (r.data_type, r.null_count) for r in profiles.column_null_profile(df).collect()}
    rows = df.collect()
    want = {f.name: (f.dataType.simpleString(), sum(1 for r in rows if r[f.name] is None)) for f in df.schema.fields}
    assert got == want


def _status(value):
    if value is None:
        return None

    def pairs(items):
        if len({k for k, _ in items}) != len(items):
            raise ValueError
        return dict(items)

    def reject(_):
        raise ValueError

    try:
        obj = json.loads(value, object_pairs_hook=pairs, parse_constant=reject)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for key, col in zip(KEYS, COLUMNS):
        v = obj.get(key)
        if v is None or isinstance(v, bool):
            return None
        if col in ("rowid", "id", "year", "isnetflix", "ishulu", "isprimevideo"):
            if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
                v = int(v)
            if not isinstance(v, int) or not -(2**31) <= v < 2**31:
                return None
        elif isinstance(v, (dict, list)):
            return None
        out[col] = v
    return out


def _imdb(text):
    if text is None:
        return None
    if text.endswith("/10"):
        text = text[:-3]
    text = text.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None
    return float(text)


def _first_records(messages):
    firsts = {}
    for m in sorted(messages, key=lambda r: (r.partition, r.offset)):
        rec = _status(m.value)
        if rec is not None and rec["id"] not in firsts:
            firsts[rec["id"]] = (m, rec)
    return firsts
