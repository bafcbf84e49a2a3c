"""Text feeds against Python's csv module, and loads of small invented feeds."""

from __future__ import annotations

import csv
import io
import os
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from railgrid.functions.numeric import decimal_number, whole_number
from railgrid.plans import text_loads
from railgrid.sources.feed import FEED, TABLE_NAMES
from tests.feedkit import rows

NUMBER = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def records_of(lines) -> dict[str, list[tuple[str, dict]]]:
    """Per table: (path, record) in table order, read with the csv module."""
    files = defaultdict(list)
    for r in sorted(lines, key=lambda r: r.line_id):
        files[r.path].append(r.line)
    out = defaultdict(list)
    for path in sorted(files):
        name = path.rsplit("/", 1)[-1].removesuffix(".txt")
        if name in FEED:
            header, *found = [r for r in csv.reader(io.StringIO("\n".join(files[path]) + "\n")) if r]
            out[name] += [(path, {c: v for c, v in zip(header, r, strict=False) if v}) for r in found]
    return out


def value(text: str | None, kind: str):
    if text is None or kind == "string":
        return text
    if not NUMBER.fullmatch(text):
        return None
    number = Decimal(text.strip())
    if kind == "double":
        return float(number)
    return int(number) if number == int(number) and -(2**63) <= number < 2**63 else None


@pytest.fixture(scope="module")
def published(spark, sf0001):
    return records_of(spark.read.parquet(f"{sf0001}/feed_lines.parquet").collect())


def test_bad_values_match_csv(spark, sf0001, published):
    expected = Counter()
    for name, table in FEED.items():
        for column, kind in table.columns:
            if kind.simpleString() != "string":
                texts = [r[column] for _, r in published[name] if column in r]
                expected[name, column, len(texts), sum(value(t, kind.simpleString()) is None for t in texts)] += 1
    assert Counter(rows(text_loads.load_bad_values(spark, sf0001))) == expected


def test_load_counts_match_csv(spark, sf0001, published):
    found = {r.table_name: r for r in text_loads.feed_text_load(spark, sf0001).collect()}
    assert set(found) == set(TABLE_NAMES)
    for name, r in found.items():
        assert (r.status == "loaded", r.rows_read) == (bool(published[name]), len(published[name]))
        keys = [tuple(x.get(k) for k in FEED[name].key) for _, x in published[name]]
        if name not in ("stop_times", "translations"):
            assert r.rows_inserted == len({k for k in keys if None not in k}) + sum(None in k for k in keys)


def test_release_changes_match_csv(spark, sf0001, published):
    for r in text_loads.feed_release_changes(spark, sf0001).collect():
        table, releases = FEED[r.table_name], defaultdict(dict)
        for path, record in published[r.table_name]:
            typed = tuple(value(record.get(c), t.simpleString()) for c, t in table.columns)
            key = tuple(typed[table.column_names.index(k)] for k in table.key)
            if None not in key:
                releases[path.split("/")[0]].setdefault(key, typed)
        old, new = releases["2026-01"], releases["2026-02"]
        same = sum(old[k] == new[k] for k in old.keys() & new.keys())
        expected = (len(new.keys() - old), len(old.keys() - new), len(old.keys() & new) - same, same)
        assert tuple(r)[1:] == expected, r.table_name


def as_lines(spark, files: dict[str, list[str]]):
    rows_of = [(path, 10 + i, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows_of, "path string, line_id long, line string").repartition(5)


def test_csv_scan_names_fields(spark, tmp_path):
    lines = ["id,name,id", " ", "", "1,a,2,3", ",,", '"4"']
    as_lines(spark, {"x/any.txt": lines, "x/empty.txt": [""]}).write.parquet(f"{tmp_path}/feed_lines.parquet")
    named = [(None, None), ("2", "a"), (None, None), (None, None)]
    expected = [("x/any.txt", n, c, v) for n, (i, name) in enumerate(named, 1) for c, v in (("id", i), ("name", name))]
    assert sorted(rows(text_loads.csv_scan(spark, str(tmp_path))), key=str) == sorted(expected, key=str)


def test_numbers_from_text(spark):
    texts = ["7", "+07", " 7.0 ", "0.7e1", "700E-2", "2.5", "-0", "", "N/A", "1,5", "4E", "NaN", "1d", "9223372036854775807", "9223372036854775808", "1e30", "1e-30", ".", "7\n", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, whole, number in rows(frame.select("t", whole_number("t"), decimal_number("t"))):
        assert (whole, number) == (value(text, "bigint"), value(text, "double")), text
