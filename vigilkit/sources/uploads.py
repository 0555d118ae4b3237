"""Uploaded CSV files: parsing, validation, conforming and the stored report table.

An upload is a header (comma-separated column names in file order) plus data
lines, one CSV record each: comma-separated, quoted with ``"`` and doubled
quotes inside. Every line is parsed by the header of its own file with
Spark's CSV parser (``from_csv``), so files with different column orders are
handled in one distributed pass. Cells are not trimmed; empty cells and the
null tokens become null.

A file is rejected when its header lacks a required column (exact names) or
when any line has more fields than the header; missing trailing fields are
null. A conformed file has the report layout: absent sex and indication
become 'Unknown', absent age 0, absent patient_id the line number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilkit.functions import dates
from vigilkit.sources.tables import OPTIONAL_DEFAULTS, REPORT_COLUMNS, REQUIRED_COLUMNS

# Cell texts that stand for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "null", "None", "nan")
# Quoted text, used to count separators outside quotes. A field with doubled quotes is several such pieces in a row.
# One repeated character class needs no stack, so fields may be of any length.
QUOTED_FIELD = r'"[^"]*"'


def header_names(header="header") -> Column:
    """The header's column names in file order."""
    return F.split(F.col(header) if isinstance(header, str) else header, ",", -1)


def field_count(line="line") -> Column:
    """Number of fields of a CSV record (separators outside quoted fields plus one)."""
    bare = F.regexp_replace(F.col(line) if isinstance(line, str) else line, QUOTED_FIELD, "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + F.lit(1)


def parse_fields(line="line", width: int = 1) -> Column:
    """ARRAY<STRING> of the first ``width`` fields; absent trailing fields are null."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(F.col(line) if isinstance(line, str) else line, schema,
                        {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def null_tokens_to_null(cell: Column, tokens=NULL_TOKENS) -> Column:
    return F.when(cell.isin(*tokens), F.lit(None).cast("string")).otherwise(cell)


def max_header_width(files: DataFrame) -> int:
    """The widest header of the upload list (a single scalar)."""
    width = files.select(F.max(F.size(header_names()))).first()[0]
    return int(width or 1)


def receipts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One receipt per uploaded file: acceptance, missing columns, parse error, rows, columns.

    Validation looks at every line of every file before anything is written.
    """
    names = header_names()
    missing = F.filter(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]),
                       lambda c: ~F.array_contains(names, c))
    added = F.filter(F.array(*[F.lit(c) for c, _ in OPTIONAL_DEFAULTS]),
                     lambda c: ~F.array_contains(names, c))
    heads = files.select("upload_id", names.alias("names"), missing.alias("missing_columns"),
                         F.concat(names, added).alias("stored_columns"))
    per_file = (lines.join(heads.select("upload_id", F.size("names").alias("width")), on="upload_id")
                .groupBy("upload_id")
                .agg(F.count(F.lit(1)).alias("line_count"),
                     F.count_if(field_count() > F.col("width")).alias("too_long")))
    out = heads.join(per_file, on="upload_id", how="left")
    parse_error = F.coalesce(F.col("too_long"), F.lit(0)) > 0
    accepted = (F.size("missing_columns") == 0) & ~parse_error
    return out.select(
        "upload_id", accepted.alias("accepted"), "missing_columns", parse_error.alias("parse_error"),
        F.when(accepted, F.coalesce(F.col("line_count"), F.lit(0))).cast("bigint").alias("rows"),
        F.when(accepted, F.col("stored_columns")).alias("columns"))


def conform_lines(lines: DataFrame, files: DataFrame, width: int, keep_extra: bool = False,
                  carry: Sequence[str] = ()) -> DataFrame:
    """Lines of uploads in the report layout, each parsed by its own file's header.

    Adds ``upload_id`` and ``line_no``. With ``keep_extra`` the parsed cells
    stay available as ``cells`` and the header as ``names`` for extra columns.
    Columns of ``lines`` named in ``carry`` are kept.
    """
    names = header_names()
    joined = lines.join(files.select("upload_id", names.alias("names")), on="upload_id")
    cells = parse_fields("line", width)
    parsed = joined.withColumn("cells", cells)

    def cell(name: str) -> Column:
        pos = F.array_position(F.col("names"), F.lit(name))
        raw = F.when(pos > 0, F.element_at(F.col("cells"), F.greatest(pos, F.lit(1)).cast("int")))
        return null_tokens_to_null(raw)

    def present(name: str) -> Column:
        return F.array_contains(F.col("names"), F.lit(name))

    line_no = F.col("line_no").cast("bigint")
    out = parsed.select(
        "upload_id", "line_no",
        F.when(present("patient_id"), cell("patient_id").try_cast("bigint")).otherwise(line_no).alias("patient_id"),
        F.when(present("sex"), cell("sex")).otherwise(F.lit("Unknown")).alias("sex"),
        F.when(present("age"), cell("age").try_cast("double")).otherwise(F.lit(0.0)).alias("age"),
        cell("drug_name").alias("drug_name"),
        F.when(present("indication"), cell("indication")).otherwise(F.lit("Unknown")).alias("indication"),
        cell("adverse_event").alias("adverse_event"),
        cell("outcome").alias("outcome"),
        dates.parse_report_date(cell("date_reported")).alias("date_reported"),
        *(["cells", "names"] if keep_extra else []), *carry)
    return out


def to_report_layout(conformed: DataFrame) -> DataFrame:
    """report_seq = line number, then the report columns."""
    return conformed.select(F.col("line_no").cast("bigint").alias("report_seq"), *REPORT_COLUMNS[1:])


def free_names(names: list[str], taken) -> list[str]:
    """Names for extra columns that differ from ``taken`` and each other in more than case; clashing ones get a ``_``."""
    used, out = {name.lower() for name in taken}, []
    for name in names:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        out.append(name)
    return out


def extra_names(header: str) -> tuple[str, ...]:
    """The header's columns that the report layout lacks, in file order."""
    return tuple(n for n in header.split(",") if n not in REPORT_COLUMNS)


def with_extra_columns(conformed: DataFrame, extras: Sequence[str], key: str) -> tuple[DataFrame, str]:
    """Files with the same extra columns, ready for storing: the report columns, the extra ones, see ``free_names``, and ``key``.

    Also returns the name of ``key`` among them.
    """
    *free, free_key = free_names([*extras, key], REPORT_COLUMNS)
    cells = [null_tokens_to_null(F.get("cells", F.array_position("names", F.lit(n)).cast("int") - 1)).alias(name)
             for n, name in zip(extras, free)]
    stored = conformed.select(F.col("line_no").cast("bigint").alias("report_seq"), *REPORT_COLUMNS[1:], *cells, F.col(key).alias(free_key))
    return stored, free_key
