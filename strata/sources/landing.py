"""Parsing of delivered extract files held as raw lines.

Each delivered file arrives as rows of (file_path, line_no, line). Line 1 of a file is
its header; data lines lose one trailing CR, split on every comma (no quoting: quotes
stay part of the value) and bind to the bronze columns of the extract named in the file
path (``.../<extract>_NNN.csv`` or ``.../<extract>.csv``). An empty field is NULL. A line is rejected with the
first failed rule:

1. ``field_count`` - the number of fields differs from the extract's columns;
2. ``bad_number``  - an id field is non-empty and not an optional minus and digits
   within BIGINT;
3. ``bad_date``    - a date field is non-empty and not a valid ``yyyy-MM-dd``;
4. ``too_long``    - a value is longer than the column allows (50, or 100 for the
   ERP customer id).

Everything is a projection over the lines, so parsing runs in parallel with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.parse import parse_bigint, parse_iso_date
from strata.sources.specs import BRONZE_SPECS, BY_EXTRACT, TableSpec

EXTRACT_PATTERN = r"([^/]+?)(?:_[0-9]+)?\.csv$"
LINE_COLUMNS = ["file_path", "line_no", "line_id", "batch_id", "received_at"]
REASONS = ("field_count", "bad_number", "bad_date", "too_long")


def extract_name(file_path: Column) -> Column:
    """The extract named in a delivered file path (``crm/batch=001/cust_info_000.csv``
    gives ``cust_info``)."""
    return F.regexp_extract(file_path, EXTRACT_PATTERN, 1)


def strip_one_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def data_lines(landing: DataFrame, keep_cr: bool = False) -> DataFrame:
    """Data lines (all but line 1 of each file) with extract, text without its last CR
    (unless ``keep_cr``) and split fields."""
    text = F.col("line") if keep_cr else strip_one_cr(F.col("line"))
    return landing.where(F.col("line_no") > 1).select(
        *LINE_COLUMNS, extract_name(F.col("file_path")).alias("extract"),
        F.col("line"), text.alias("text"), F.split(text, ",", -1).alias("fields"))


def _field(i: int) -> Column:
    return F.nullif(F.try_element_at(F.col("fields"), F.lit(i + 1)), F.lit(""))


def rejection_reason(spec: TableSpec) -> Column:
    """First failed rule of a data line of ``spec``'s extract; NULL for a good line."""
    cols = spec.columns
    values = {c: _field(i) for i, c in enumerate(cols)}
    count_bad = F.size("fields") != len(cols)
    number_bad = F.lit(False)
    for c in spec.id_fields:
        number_bad = number_bad | (values[c].isNotNull() & parse_bigint(values[c]).isNull())
    date_bad = F.lit(False)
    for c in spec.date_fields:
        date_bad = date_bad | (values[c].isNotNull() & parse_iso_date(values[c]).isNull())
    long_bad = F.lit(False)
    for c in cols:
        long_bad = long_bad | F.coalesce(F.length(values[c]) > spec.limit(c), F.lit(False))
    return (F.when(count_bad, "field_count").when(number_bad, "bad_number")
            .when(date_bad, "bad_date").when(long_bad, "too_long"))


def typed_values(spec: TableSpec) -> list[Column]:
    """The bronze columns of ``spec`` bound by position from the split fields."""
    out = []
    for i, field in enumerate(spec.schema.fields):
        value = _field(i)
        if field.name in spec.id_fields:
            value = parse_bigint(value)
        elif field.name in spec.date_fields:
            value = parse_iso_date(value)
        out.append(value.cast(field.dataType).alias(field.name))
    return out


def bind_extract(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Data lines of one extract with typed bronze columns and ``reason`` (NULL when
    the line is good)."""
    mine = lines.where(F.col("extract") == spec.extract)
    return mine.select(*LINE_COLUMNS, "extract", "line", *typed_values(spec),
                       rejection_reason(spec).alias("reason"))


def good_rows(bound: DataFrame, spec: TableSpec, keep_source: bool = False) -> DataFrame:
    cols = (LINE_COLUMNS if keep_source else []) + spec.columns
    return bound.where(F.col("reason").isNull()).select(*cols)


def rejected_lines(bound: DataFrame) -> DataFrame:
    """Quarantine rows: where the line came from, the raw text and why it failed."""
    return bound.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "line_id", "batch_id", "received_at", "extract", "reason",
        "line")


def bind_all(lines: DataFrame) -> dict[str, DataFrame]:
    return {spec.extract: bind_extract(lines, spec) for spec in BRONZE_SPECS}


def reasons_by_file(lines: DataFrame) -> DataFrame:
    """Rejected data lines per file and first failed rule, over all extracts."""
    out = None
    for spec in BRONZE_SPECS:
        part = bind_extract(lines, spec).where(F.col("reason").isNotNull()) \
            .select("file_path", "reason")
        out = part if out is None else out.unionByName(part)
    return out.groupBy("file_path", "reason").agg(F.count(F.lit(1)).alias("lines"))


def validate_files(landing: DataFrame) -> DataFrame:
    """Per delivered file: header check, line endings, data line count, line gaps."""
    expected = None
    name = extract_name(F.col("file_path"))
    for spec in BRONZE_SPECS:
        header = ",".join(spec.columns).lower()
        expected = (F.when(name == spec.extract, F.lit(header)) if expected is None
                    else expected.when(name == spec.extract, F.lit(header)))
    per_file = landing.groupBy("file_path").agg(
        F.min("batch_id").alias("batch_id"),
        F.min("received_at").alias("received_at"),
        F.max(F.when(F.col("line_no") == 1, strip_one_cr(F.col("line")))).alias("__header"),
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
        F.count_if(F.col("line").endswith("\r")).alias("crlf_lines"),
        F.min("line_no").alias("__min_no"), F.max("line_no").alias("__max_no"),
        F.countDistinct("line_no").alias("__distinct_no"))
    header_ok = F.coalesce(F.lower(F.col("__header")) == expected, F.lit(False))
    gaps = ~((F.col("__min_no") == 1) & (F.col("__distinct_no") == F.col("__max_no")))
    return per_file.select(
        "file_path", name.alias("extract"), "batch_id", "received_at",
        header_ok.alias("header_ok"), F.col("data_lines").cast("bigint").alias("data_lines"),
        F.col("crlf_lines").cast("bigint").alias("crlf_lines"),
        gaps.alias("has_line_gaps"))


def spec_for(extract: str) -> TableSpec:
    return BY_EXTRACT[extract]


def quality_by_delivery(landing: DataFrame) -> DataFrame:
    """Per delivery batch and extract: files, data lines, rejected lines by rule, the
    reject rate and the share of lines ending in CR. Tracks whether each source system
    delivers cleaner files over time."""
    lines = data_lines(landing)
    rejected = None
    for spec in BRONZE_SPECS:
        part = bind_extract(lines, spec).select("batch_id", "extract", "reason")
        rejected = part if rejected is None else rejected.unionByName(part)
    per_rule = [F.count_if(F.col("reason") == r).cast("bigint").alias(r) for r in REASONS]
    counts = rejected.groupBy("batch_id", "extract").agg(
        F.count(F.lit(1)).alias("data_lines"), *per_rule,
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rejected"))
    files = landing.groupBy("batch_id", extract_name(F.col("file_path")).alias("extract")).agg(
        F.countDistinct("file_path").alias("files"),
        F.count_if(F.col("line").endswith("\r")).cast("bigint").alias("__crlf"),
        F.count(F.lit(1)).alias("__all"))
    return files.join(counts, ["batch_id", "extract"], "left").select(
        "batch_id", "extract", "files",
        F.coalesce("data_lines", F.lit(0).cast("bigint")).alias("data_lines"),
        *[F.coalesce(r, F.lit(0).cast("bigint")).alias(r) for r in REASONS],
        F.coalesce("rejected", F.lit(0).cast("bigint")).alias("rejected"),
        F.when(F.col("data_lines") > 0, F.col("rejected") / F.col("data_lines"))
        .alias("reject_rate"),
        (F.col("__crlf") / F.col("__all")).alias("crlf_share"))
