"""CSV exports: the Spark parser against a plain-Python parser, ingest, and checks."""

from __future__ import annotations

import datetime as dt
import os
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from metricgate.operators import quality, staging
from metricgate.plans import jobs
from metricgate.plans.ingest import ingest_sales_drops, landed_sales
from metricgate.plans.expected import expected_sql
from metricgate.sources.drops import parse_sales_drops
from metricgate.sources.tables import SALES_NAMES, read_drops, read_targets
from tests.helpers import normalized

NAMES = SALES_NAMES


def _split(line: str) -> list[str] | None:
    """Split at commas outside double quotes; None when a quote is misplaced."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, value = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                value.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    value.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append('"' + "".join(value) + '"')
        else:
            k = i
            while k < n and line[k] not in ',"':
                k += 1
            if k < n and line[k] == '"':
                return None
            fields.append(line[i:k])
            i = k
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


def _value(token: str):
    text = token[1:-1] if token.startswith('"') and len(token) >= 2 else token
    return None if text == "" else text


def _convert(name: str, text):
    if text is None:
        return True, None
    if name == "OrderDate":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return False, None
        try:
            return True, dt.date.fromisoformat(text)
        except ValueError:
            return False, None
    if name in ("Revenue", "Profit"):
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) or \
                re.fullmatch(r"(?i)[+-]?(nan|inf|infinity)", text):
            return True, float(text)
        return False, None
    if name == "Orders":
        if re.fullmatch(r"[+-]?[0-9]+", text) and -2**31 <= int(text) < 2**31:
            return True, int(text)
        return False, None
    return True, text


def brute_force_parse(rows):
    """The parsing rules, line by line, in plain Python."""
    files: dict[str, list] = {}
    for file_name, line_no, line in rows:
        files.setdefault(file_name, []).append((line_no, line))
    out = []
    for file_name, lines in files.items():
        lines.sort()
        header_tokens = _split(lines[0][1])
        header = [_value(t) for t in header_tokens] if header_tokens is not None else None
        header_ok = header is not None and sorted(h or "" for h in header) == sorted(NAMES)
        for line_no, line in lines[1:]:
            if re.fullmatch(r" *", line):
                continue
            tokens = _split(line)
            values = [None] * 7
            ok = header_ok and tokens is not None and len(tokens) == 7
            if ok:
                by_name = dict(zip(header, [_value(t) for t in tokens]))
                for i, name in enumerate(NAMES):
                    good, values[i] = _convert(name, by_name[name])
                    ok = ok and good
            if not ok:
                values = [None] * 7
            out.append((file_name, line_no, *values, ok))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_parser_matches_plain_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = pq.read_table(os.path.join(tables, "sales_drops.parquet")).to_pylist()
    expected = brute_force_parse([(r["file_name"], r["line_no"], r["line"]) for r in rows])
    parsed = parse_sales_drops(read_drops(spark, tables))
    got = parsed.select("file_name", "line_no", *NAMES, "parsed")
    assert normalized(got.collect()) == normalized(expected)
    assert parsed.filter("not parsed and (error is null or error = '')").count() == 0
    assert parsed.filter("parsed and error is not null").count() == 0


def test_parser_edge_lines(spark):
    # Made-up lines covering quoting, reordered headers and bad values.
    rows = [("a.csv", 1, "Revenue,Orders,Department,Region,DataSource,OrderDate,Profit"),
            ("a.csv", 2, '10.5,3,"Cards, Co-brand"," West",ERP,2026-01-05,2.25'),
            ("a.csv", 3, '"1,234.50",3,Retail,West,ERP,2026-01-05,2'),
            ("a.csv", 4, "10,3.0,Retail,West,ERP,2026-02-30,2"),
            ("a.csv", 5, "   "),
            ("a.csv", 6, 'NaN,-4,Retail,,"say ""hi""",2026-01-05,'),
            ("b.csv", 1, "OrderDate,Region,Department,Revenue_USD,Profit,Orders,DataSource"),
            ("b.csv", 2, "2026-01-01,West,Retail,1,1,1,POS")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {(r["file_name"], r["line_no"]): r for r in parse_sales_drops(df).collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 6), ("b.csv", 2)}
    first = got[("a.csv", 2)]
    assert first["parsed"] and first["Region"] == " West" and first["Department"] == "Cards, Co-brand"
    assert first["Revenue"] == 10.5 and first["Orders"] == 3 and first["OrderDate"] == dt.date(2026, 1, 5)
    assert not got[("a.csv", 3)]["parsed"] and got[("a.csv", 3)]["Revenue"] is None
    assert not got[("a.csv", 4)]["parsed"]
    sixth = got[("a.csv", 6)]
    assert sixth["parsed"] and sixth["Region"] is None and sixth["DataSource"] == 'say "hi"'
    assert sixth["Profit"] is None and sixth["Orders"] == -4
    assert not got[("b.csv", 2)]["parsed"] and got[("b.csv", 2)]["error"] == "invalid header"


def test_ingest_loads_each_file_once(spark, data_root, scratch):
    drops = read_drops(spark, os.path.join(data_root, "odd"))
    first = ingest_sales_drops(spark, drops, scratch)
    landed = landed_sales(spark, scratch).count()
    second = ingest_sales_drops(spark, drops, scratch)
    assert landed_sales(spark, scratch).count() == landed
    assert normalized(first.collect()) == normalized(second.collect())
    files = drops.select("file_name").distinct().count()
    assert first.count() == files
    totals = first.agg({"loaded_rows": "sum", "bad_rows": "sum", "records": "sum"}).first()
    assert totals["sum(loaded_rows)"] == landed
    assert totals["sum(records)"] == totals["sum(loaded_rows)"] + totals["sum(bad_rows)"]


def test_drops_quality_report_matches_expected_checks(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    report = jobs.drops_quality_report(spark, tables)
    parsed = parse_sales_drops(read_drops(spark, tables)).filter("parsed").select(*NAMES).toPandas()
    con = duckdb.connect()
    con.register("parsed_drops", parsed)
    con.execute("CREATE VIEW sales_ops AS SELECT * FROM parsed_drops")
    con.execute(f"CREATE VIEW kpi_targets AS SELECT * FROM read_parquet('{tables}/kpi_targets.parquet')")
    expected = con.execute(expected_sql("quality_report")).fetchall()
    assert normalized(report.collect()) == normalized(expected)
    blocking = {r["check"]: r["failed_rows"] for r in report.collect() if r["severity"] == quality.BLOCKING}
    assert blocking["staging: duplicate grain (Date+Region+Department)"] > 0
    raw = parse_sales_drops(read_drops(spark, tables)).filter("parsed").select(*NAMES)
    assert staging.stage_deduplicate(raw).count() <= raw.count()
    assert read_targets(spark, tables).count() > 0
