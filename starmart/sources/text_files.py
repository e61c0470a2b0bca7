"""Read delivered text files line by line so that large files can be split across tasks.

Validation follows the rules in ``extracts``. The field count is checked on the full line before
any column is selected, so the loaded rows never depend on downstream column pruning.
"""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.labels import first_match
from starmart.operators.lookup import Lookup
from starmart.session import materialize, materialize_as_table
from starmart.sources import extracts
from starmart.sources.extracts import BAD_ENCODING, BAD_HEADER, LOADED
from starmart.sources.schemas import LAYOUTS, Layout


class MalformedTextError(ValueError):
    """Raised when a trusted export contains an invalid file or a malformed line."""


class TextFiles:
    """Reader for the text files under ``path``.

    Files are read once into shared scratch storage and never modified. Each file's kind is taken
    from its parent directory name, unless a single ``layout`` is given for all files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None = None,
        encoding: str = "UTF-8",
    ) -> None:
        self._layouts = [layout] if layout else LAYOUTS
        self._kind = F.lit(layout.kind) if layout else _path_part(-2)
        self._encoding = encoding
        self._source = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)

    @cached_property
    def files(self) -> DataFrame:
        """The ``path``, ``file_name``, ``kind`` and ``status`` of every file, even if empty."""
        paths = F.from_json(
            F.lit(json.dumps(self._source.inputFiles())), "array<string>"
        )
        paths_df = self._source.sparkSession.range(1).select(
            F.explode(paths).alias("path")
        )
        file_checks = self._splits.groupBy("path").agg(
            F.bool_and("is_valid").alias("is_valid"),
            F.min_by("first_line", "split").alias("header"),
        )
        has_header = F.col("header") == extracts.expected_header(self._layouts)
        status = first_match(
            [(~F.col("is_valid"), BAD_ENCODING), (has_header, LOADED)], BAD_HEADER
        )
        return materialize(
            paths_df.select(_strip_scheme("path"))
            .join(file_checks, "path", "left")
            .withColumns({"file_name": _path_part(-1), "kind": self._kind})
            .select("path", "file_name", "kind", status.alias("status"))
        )

    def loaded_rows(self, layout: Layout) -> DataFrame:
        """Return valid rows for ``layout`` as raw strings, with ``file_name`` and ``line_no``."""
        return extracts.parse_records(self._records, layout)

    def quarantined(self) -> DataFrame:
        """Return malformed lines and rejected files (with null ``line_no`` and ``content``)."""
        rejected = self.files.filter(F.col("status") != LOADED)
        reasons = rejected.selectExpr("file_name", "kind", "status AS reason")
        return extracts.malformed_records(self._records).unionByName(
            reasons, allowMissingColumns=True
        )

    @cached_property
    def _lines(self) -> DataFrame:
        text = F.col("value")
        if self._encoding != "UTF-8":
            text = F.decode(text.cast("binary"), self._encoding)
        return materialize_as_table(
            self._source.select(
                _strip_scheme("_metadata.file_path"),
                F.col("_metadata.file_block_start").alias("split"),
                F.monotonically_increasing_id().alias("ordinal"),
                extracts.strip_carriage_return(F.try_validate_utf8(text)).alias("line"),
            )
        )

    @cached_property
    def _splits(self) -> DataFrame:
        """One row per input split, the part of a file read by a single task."""
        return materialize(
            self._lines.groupBy("path", "split").agg(
                F.count("*").alias("lines"),
                F.min("ordinal").alias("first_ordinal"),
                F.min_by("line", "ordinal").alias("first_line"),
                (F.count("line") == F.count("*")).alias("is_valid"),
            )
        )

    @cached_property
    def _records(self) -> DataFrame:
        split_key = F.struct("path", "split").alias("stretch")
        prior_lines = F.sum("lines").over(
            Window.partitionBy("path").orderBy("split")
        ) - F.col("lines")
        line_offset = (prior_lines + 1 - F.col("first_ordinal")).alias("shift")
        valid_splits = self._splits.join(
            self.files.filter(F.col("status") == LOADED), "path"
        )
        lines = (
            Lookup(
                valid_splits.select(split_key, "file_name", "kind", line_offset),
                "stretch",
            )
            .join(self._lines.select(split_key, "ordinal", "line"), "inner")
            .withColumn("line_no", F.col("ordinal") + F.col("shift"))
        )
        return extracts.extract_records(lines, self._layouts)


def read_delimited(
    spark: SparkSession, path: str, layout: Layout, encoding: str = "UTF-8"
) -> DataFrame:
    """Read trusted exports as staging rows; raise ``MalformedTextError`` on a bad file or line."""
    files = TextFiles(spark, path, layout, encoding)
    if errors := files.quarantined().select("file_name", "line_no", "reason").take(3):
        raise MalformedTextError(
            f"{path} cannot be loaded as it is: {list(map(tuple, errors))}"
        )
    return files.loaded_rows(layout).select(*layout.columns)


def _strip_scheme(uri_col: str) -> Column:
    return F.regexp_replace(uri_col, r"\A\w+:/+", "/").alias("path")


def _path_part(position: int) -> Column:
    part = F.split_part("path", F.lit("/"), F.lit(position))
    return F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))
