"""Parse received CSV exports, stored one row per physical line, into typed sales rows.

A file is the lines sharing a ``file_name``; its lowest line number is the
header, which names the seven sales columns in any order. Each later line that
is not blank is a record. Lines are tokenized with built-in regular
expressions following RFC 4180: fields split at commas outside double quotes,
a quoted field loses its quotes and ``""`` inside becomes ``"``. The
tokenizer is anchored at the end of the previous field, so a stray quote
leaves text unconsumed and the line is reported instead of mis-split.

Every value is converted strictly (a real ``YYYY-MM-DD`` date, plain signed
decimals or NaN/Infinity words for money, signed digits in INT range for
Orders); a line parses only if its header is valid, it has exactly seven
fields and every non-empty field converts. Otherwise its values are NULL and
``error`` says why. Each file's header is found with one aggregate per file
and joined back, so a file holding a large share of the lines does not put
them all in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricgate.sources.tables import SALES_COLUMNS, SALES_NAMES

# One field followed by its comma: a quoted field ("" escapes a quote) or an
# unquoted run without commas or quotes. \G anchors each field to the end of
# the previous one, so fields are consumed left to right without gaps.
# The possessive repeats never step back, so a field may have any length.
_FIELD = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'
# \z is the very end; $ would also match before a final line break.
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_SPECIAL = r"^(?i)[+-]?(nan|inf|infinity)\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_BLANK = r"^ *\z"

PARSED_COLUMNS = (["file_name", "line_no"] + SALES_NAMES + ["parsed", "error"])


def csv_tokens(line: Column) -> Column:
    """The raw fields of one CSV line (still quoted), in order."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)


def fully_tokenized(line: Column, tokens: Column) -> Column:
    """True when the fields and their commas cover the whole line."""
    used = F.aggregate(F.transform(tokens, lambda t: F.length(t) + 1), F.lit(0), lambda a, b: a + b)
    return used == F.length(line) + 1


def unquote(token: Column) -> Column:
    """A field's value: quotes removed, "" turned into ", empty fields NULL."""
    inner = F.regexp_replace(F.substring(token, 2, F.length(token) - 2), '""', '"')
    value = F.when(token.startswith('"') & (F.length(token) >= 2), inner).otherwise(token)
    return F.when(value == "", F.lit(None)).otherwise(value)


def file_headers(drops: DataFrame) -> DataFrame:
    """Per file: header line number, its column names and whether the header is valid."""
    heads = drops.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line", "line_no").alias("header_line"))
    tokens = csv_tokens(F.col("header_line"))
    names = F.transform(tokens, unquote)
    expected = F.array_sort(F.array(*[F.lit(n) for n in SALES_NAMES]))
    valid = (fully_tokenized(F.col("header_line"), tokens)
             & (F.size(names) == len(SALES_NAMES))
             & F.coalesce(F.array_sort(names) == expected, F.lit(False)))
    return heads.select("file_name", "header_no", names.alias("header"), valid.alias("header_ok"))


def _field(values: Column, header: Column, name: str) -> Column:
    position = F.array_position(header, F.lit(name)).cast("int")
    return F.when(position > 0, F.try_element_at(values, position))


def _conversion(name: str, kind: str, text: Column) -> tuple[Column, Column]:
    """(typed value, error text or NULL) for one field of a record."""
    if kind == "date":
        value = F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    elif kind == "double":
        value = F.when(text.rlike(_DECIMAL) | text.rlike(_SPECIAL), text.try_cast("double"))
    elif kind == "int":
        value = F.when(text.rlike(_INTEGER), text.try_cast("int"))
    else:
        value = text
    bad = text.isNotNull() & value.isNull()
    return value, F.when(bad, F.concat(F.lit(f"bad {name}: "), text))


def parse_sales_drops(drops: DataFrame, keep_line: bool = False) -> DataFrame:
    """One typed row per record line, with ``parsed`` and ``error`` (and ``line`` if kept)."""
    headers = file_headers(drops)
    records = (drops.join(headers, "file_name")
               .filter((F.col("line_no") > F.col("header_no")) & ~F.col("line").rlike(_BLANK)))
    tokens = csv_tokens(F.col("line"))
    shaped = records.select("file_name", "line_no", "header", "header_ok", "line",
                            fully_tokenized(F.col("line"), tokens).alias("_whole"),
                            F.transform(tokens, unquote).alias("_values"))
    converted = []
    errors = [
        F.when(~F.col("header_ok"), F.lit("invalid header")),
        F.when(F.col("header_ok") & ~F.col("_whole"), F.lit("unbalanced quotes")),
        F.when(F.col("header_ok") & F.col("_whole") & (F.size("_values") != len(SALES_COLUMNS)),
               F.concat(F.lit("expected 7 fields, got "), F.size("_values").cast("string"))),
    ]
    shape_ok = F.col("header_ok") & F.col("_whole") & (F.size("_values") == len(SALES_COLUMNS))
    for name, kind in SALES_COLUMNS:
        value, error = _conversion(name, kind, _field(F.col("_values"), F.col("header"), name))
        converted.append(value.cast(kind).alias(name))
        errors.append(F.when(shape_ok, error))
    typed = shaped.select("file_name", "line_no", "line", *converted,
                          F.concat_ws("; ", *errors).alias("_error"))
    parsed = F.col("_error") == ""
    return typed.select(
        "file_name", "line_no",
        *[F.when(parsed, F.col(n)).alias(n) for n in SALES_NAMES],
        parsed.alias("parsed"),
        F.when(~parsed, F.col("_error")).alias("error"),
        *(["line"] if keep_line else []))


def file_summary(headers: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: header_ok, records, loaded_rows (parsed) and bad_rows."""
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("parsed")).alias("loaded_rows"))
    joined = headers.join(counts, "file_name", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    loaded = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    return joined.select("file_name", "header_ok", records.alias("records"),
                         loaded.alias("loaded_rows"), (records - loaded).alias("bad_rows"))
