"""Typed rows from the lines of many CSV files, whatever order each file has its columns in.

Lines are split and read with SQL functions only, so they stay in the JVM, and a line that can't be read
keeps its reason instead of stopping the import.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How numbers and times are written; Spark's own casts accept more, such as "1d", "NaN" or a date alone.
FORMATS = {
    "bigint": r"^[+-]?\d+$",
    "double": r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$",
    "timestamp_ntz": r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$",
}


def split_line(line: Column) -> Column:
    """The values of a CSV line: cut at commas outside double quotes, quotes taken off, two inside standing for one."""
    # every second part between quotes is quoted; its commas are written \\c, and a backslash itself \\b
    parts = F.split(F.replace(line, F.lit("\\"), F.lit("\\b")), '"', -1)
    marked = F.transform(parts, lambda part, i: F.when(i % 2 == 1, F.replace(part, F.lit(","), F.lit("\\c"))).otherwise(part))

    def value(v: Column) -> Column:
        quoted = F.when(F.length(v) >= 2, v.startswith('"') & v.endswith('"')).otherwise(False)
        v = F.when(quoted, F.replace(v.substr(F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))).otherwise(v)
        return F.replace(F.replace(v, F.lit("\\c"), F.lit(",")), F.lit("\\b"), F.lit("\\"))

    return F.transform(F.split(F.array_join(marked, '"'), ",", -1), value)


def _read(text: Column, kind: str) -> Column:
    """The text as its type, null where it is empty or unreadable. Strings are kept as written."""
    if kind == "string":
        return F.nullif(text, F.lit(""))
    text = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(FORMATS[kind]), text.try_cast(kind))


def typed_lines(lines: DataFrame, types: Mapping[str, str], required: str) -> DataFrame:
    """One row per line after the first of each file: file_id, line_no, line, the columns of ``types`` and a reason.

    ``lines`` (file_id, line_no, line) may repeat rows; copies count once. Line 1 names a file's columns, in any
    order and case, with white space around them. ``types`` maps column names to ``string`` or a type in FORMATS.
    ``reason`` is null for good lines, else the first of: no_header (line 1 is missing), missing_column (it lacks
    a column of ``types``), value_count (more or fewer values than line 1), no_<required>, bad_<column>.
    """
    lines = lines.select("file_id", "line_no", "line").dropDuplicates(["file_id", "line_no"])
    names = F.transform(split_line(F.col("line")), lambda n: F.lower(F.regexp_replace(n, r"^\s+|\s+$", "")))
    headers = lines.where("line_no = 1").select("file_id", names.alias("_names"))
    rows = lines.where("line_no > 1").withColumn("_values", split_line(F.col("line"))).join(headers, "file_id", "left")
    text = {c: F.try_element_at("_values", F.nullif(F.array_position("_names", c).cast("int"), F.lit(0))) for c in types}
    rows = rows.select("*", *(t.alias(f"_{c}") for c, t in text.items()))
    values = {c: _read(F.col(f"_{c}"), kind) for c, kind in types.items()}
    reason = F.when(F.col("_names").isNull(), "no_header") \
        .when(~F.forall(F.array(*map(F.lit, types)), lambda c: F.array_contains("_names", c)), "missing_column") \
        .when(F.size("_values") != F.size("_names"), "value_count") \
        .when(F.trim(f"_{required}") == "", f"no_{required}")
    for c, value in values.items():
        reason = reason.when(value.isNull() & F.col(f"_{c}").rlike(r"\S"), f"bad_{c}")
    return rows.select("file_id", "line_no", "line", *(v.alias(c) for c, v in values.items()), reason.alias("reason"))
