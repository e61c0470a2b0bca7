"""Parse text extracts into staging rows and quarantine rejected files and malformed lines.

``files`` is a DataFrame of ``file_name``, ``kind`` and binary ``content``. Each file is UTF-8 text
with one record per line and unquoted, semicolon-delimited fields. Files are validated and split
in the task that reads them, with no shuffle. See ``text_files`` for reading files from disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import first_match
from starmart.sources.schemas import LAYOUTS, SEPARATOR, Layout

LINEAGE_SCHEMA = "file_name string, line_no int"
QUARANTINE_SCHEMA = (
    "file_name string, kind string, line_no int, reason string, content binary"
)

LOADED = "loaded"
BAD_ENCODING = "bad_encoding"
BAD_HEADER = "bad_header"
BAD_FIELD_COUNT = "bad_field_count"


def file_status() -> Column:
    """Validate a file's encoding and header, returning ``LOADED`` or the first failure reason."""
    text = F.col("content").cast("string")
    first_line = F.regexp_replace(
        F.substring_index(text, "\n", 1), r"\A\x{FEFF}|\r\z", ""
    )
    has_header = first_line == expected_header(LAYOUTS)
    return first_match(
        [(~F.is_valid_utf8(text), BAD_ENCODING), (has_header, LOADED)], BAD_HEADER
    )


def loaded_rows(files: DataFrame, layout: Layout) -> DataFrame:
    """Return valid records for ``layout`` as raw strings, with ``file_name`` and ``line_no``."""
    return parse_records(_records(files), layout)


def quarantined(files: DataFrame) -> DataFrame:
    """Return rejected files (null ``line_no``) and malformed lines, each with its raw bytes."""
    rejected_df = files.withColumn("reason", file_status()).filter(
        F.col("reason") != LOADED
    )
    return malformed_records(_records(files)).unionByName(
        rejected_df, allowMissingColumns=True
    )


def expected_header(layouts: Sequence[Layout]) -> Column:
    """Return the expected header for each row's ``kind``, or null if the kind is unknown."""
    return first_match(
        (F.col("kind") == layout.kind, layout.header) for layout in layouts
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def extract_records(
    lines_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Drop empty and header lines, and set ``is_complete`` if the field count matches the layout."""
    line = F.col("line")
    separator_count = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit(SEPARATOR))
    )
    expected_count = first_match(
        (F.col("kind") == layout.kind, len(layout.fields)) for layout in layouts
    )
    records_df = lines_df.filter(
        (F.col("line_no") > 1) & ~line.isin("", expected_header(layouts))
    )
    return records_df.withColumn("is_complete", separator_count + 1 == expected_count)


def parse_records(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Split the complete records for ``layout`` into columns."""
    complete_df = records_df.filter(
        (F.col("kind") == layout.kind) & F.col("is_complete")
    )
    split_df = complete_df.select(
        "file_name", "line_no", F.split("line", SEPARATOR).alias("fields")
    )
    fields = (
        F.get("fields", index).alias(name) for index, name in enumerate(layout.columns)
    )
    return split_df.select("file_name", "line_no", *fields)


def malformed_records(records_df: DataFrame) -> DataFrame:
    """Return records with the wrong field count, in the quarantine schema."""
    reason = F.lit(BAD_FIELD_COUNT)
    content = F.col("line").cast("binary")
    return records_df.filter(~F.col("is_complete")).select(
        "file_name", "kind", "line_no", reason.alias("reason"), content.alias("content")
    )


def _records(files: DataFrame) -> DataFrame:
    indexed_lines = F.posexplode(F.split(F.col("content").cast("string"), "\n")).alias(
        "index", "raw"
    )
    lines_df = files.filter(file_status() == LOADED).select(
        "file_name", "kind", indexed_lines
    )
    return extract_records(
        lines_df.withColumns(
            {"line_no": F.col("index") + 1, "line": strip_carriage_return(F.col("raw"))}
        )
    )
