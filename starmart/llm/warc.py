"""Write, read and index uncompressed web archives in the WARC format (ISO 28500)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.text import as_text
from starmart.session import materialize_as_table
from starmart.sources.paths import StoragePath

VERSION = "WARC/1.1"
RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 100_000

# The delimiter between consecutive records, which matches both WARC 1.0 and 1.1.
_VERSION_STEM = "WARC/1."
_BOUNDARY = RECORD_END + _VERSION_STEM


def write_archive(
    pages: DataFrame,
    output_dir: str,
    captured_at: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` as a resource record in a new directory.

    ``captured_at`` is a UTC timestamp such as ``2024-05-01T00:00:00Z``. Null HTML is written as an
    empty payload, and a null URL as ``about:blank``. Identical rows produce identical records.
    """
    payload = as_text("html")
    target_uri = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "%20"
    )
    record_hash = F.md5(F.concat_ws(" ", "page_id", target_uri, F.xxhash64(payload)))
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-8$3-8$4-$5"
    )
    headers = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": target_uri,
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(payload),
    }
    header_lines = (
        F.concat(F.lit(f"{field}: "), value) for field, value in headers.items()
    )
    record = F.concat_ws("\r\n", F.lit(VERSION), *header_lines, F.lit(""), payload)
    writer = pages.select(record).write.option("maxRecordsPerFile", records_per_file)
    writer.text(output_dir, lineSep=RECORD_END)
    output_path = StoragePath(pages.sparkSession, output_dir)
    for index, part_file in enumerate(sorted(output_path.children("part-"), key=str)):
        part_file.rename(output_path / f"pages-{index:06d}.warc")


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files under ``input_dir`` as records, with parallelism based on input size.

    Returns ``file`` (the relative path), ``file_size``, ``record`` (without the surrounding
    delimiter bytes), and ``split`` and ``ordinal``, which define the record order.

    Files are split where a record terminator is followed by a version line, never by
    ``Content-Length``, so a corrupt header cannot affect later records. A payload that contains
    the delimiter is read as two rows. An empty file produces no rows.
    """
    root = StoragePath(spark, input_dir).uri
    return spark.read.text(
        input_dir, lineSep=_BOUNDARY, recursiveFileLookup=True
    ).select(
        F.substr("_metadata.file_path", F.lit(len(root) + 2)).alias("file"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("ordinal"),
        F.col("value").cast("binary").alias("record"),
    )


def index_records(records: DataFrame, archive_cols: Sequence[str] = ()) -> DataFrame:
    """Build a byte-offset index of the ``records`` returned by :func:`read_records`.

    Returns ``file``, ``file_size``, byte ``offset`` and ``length``, ``uri`` and SHA-256 ``digest``,
    along with ``archive_cols``, which identify the archive when there are several.

    Record bytes are hashed map-side and never shuffled. Offsets are a running sum of record
    lengths within each split, plus the total length of the preceding splits.
    """
    header = F.substring_index(F.col("record").cast("string"), RECORD_END, 1)
    uri = F.regexp_extract(header, r"(?i)\nWARC-Target-URI: *([^\r\n]*)", 1)
    file_keys = [*archive_cols, "file"]
    split_keys = [*archive_cols, "file", "split"]
    hashed_records = materialize_as_table(
        records.select(
            *split_keys,
            "ordinal",
            "file_size",
            (F.octet_length("record") + len(_BOUNDARY)).alias("stride"),
            uri.alias("uri"),
            F.unhex(F.sha2("record", 256)).alias("digest"),
        )
    )

    def sum_preceding_bytes(keys: Sequence[str], order_col: str) -> Column:
        return F.sum("stride").over(
            Window.partitionBy(*keys).orderBy(order_col)
        ) - F.col("stride")

    split_sizes = hashed_records.groupBy(*split_keys).agg(
        F.sum("stride").alias("stride")
    )
    split_offsets = split_sizes.select(
        *split_keys, sum_preceding_bytes(file_keys, "split").alias("carried")
    )
    raw_offset = (
        F.col("carried")
        + sum_preceding_bytes(split_keys, "ordinal")
        - len(_VERSION_STEM)
    )
    offset = F.greatest("cut", F.lit(0))
    length = F.least(F.col("cut") + F.col("stride"), "file_size") - offset
    return (
        hashed_records.join(split_offsets, split_keys)
        .withColumn("cut", raw_offset)
        .withColumns(
            {"offset": offset, "length": length, "uri": F.nullif("uri", F.lit(""))}
        )
        .select(*file_keys, "file_size", "offset", "length", "uri", "digest")
    )
