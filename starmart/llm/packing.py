"""Sequence packing for training. Documents are split only if they exceed the sequence length."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import as_text
from starmart.llm.bin_completion import pack_sizes
from starmart.llm.corpus import split_batches, limit_arrow_batches
from starmart.llm.memory import release_freed_memory
from starmart.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from starmart.session import materialize_as_table

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0

# Chunks are packed in random groups of about this size. Each group wastes about half a sequence.
GROUP_SIZE = 8192

_BATCH_BYTES = 4 * 1024 * 1024
_PIECE_TYPES = {
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids": pa.binary(),
}


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int = SEQUENCE_LENGTH,
    eod_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``eod_id`` and split the tokens into chunks.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). All
    chunks but the first have ``max_length`` tokens. A null or empty text yields one chunk with only
    ``eod_id``. Rows with a null or duplicate id are processed like any other. The tokenizer file is
    read on the driver.
    """
    limit_arrow_batches(documents.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers retain broadcasts between tasks, so the encoder's word cache is reused.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        for batch in split_batches(batches, _BATCH_BYTES):
            row_indices, chunks = [], []
            for row, ids in enumerate(
                broadcast.value["encoder"].encode(batch["text"].to_pylist())
            ):
                doc_chunks = list(
                    _iter_chunks(
                        np.append(ids, TOKEN_ID_DTYPE.type(eod_id)), max_length
                    )
                )
                row_indices += [row] * len(doc_chunks)
                chunks += doc_chunks
            columns = map(pa.array, zip(*chunks, strict=True), _PIECE_TYPES.values())
            doc_ids = batch["doc_id"].take(row_indices)
            yield pa.record_batch([doc_ids, *columns], ["doc_id", *_PIECE_TYPES])
            release_freed_memory()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    text = F.make_valid_utf8(as_text("text")).cast("binary").alias("text")
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    return documents.select("doc_id", text).mapInArrow(tokenize_batches, schema)


def pack_chunks(
    chunks: DataFrame, max_length: int = SEQUENCE_LENGTH, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk of at most ``max_length`` tokens.

    A full-length chunk forms its own sequence and skips the shuffle. The others are grouped
    round-robin by storage position to avoid key skew, and each group is packed by bin completion.
    Drop ``ids`` first if only the layout is needed.
    """
    with_ids = chunks.withColumn("sequence_id", F.monotonically_increasing_id())
    unpacked = materialize_as_table(with_ids).withColumn(
        "offset", F.lit(0).cast("bigint")
    )
    short_chunks = unpacked.filter(F.col("length") < max_length)
    num_groups = max(math.ceil(short_chunks.count() / group_size), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group, max_length)

    packed = short_chunks.groupBy(F.col("sequence_id") % num_groups).applyInArrow(
        pack_group, short_chunks.schema
    )
    return packed.unionByName(unpacked.filter(F.col("length") >= max_length))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` per ``sequence_id``, listing their ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    layout_cols = F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.offset").alias(
        "offsets"
    )
    sequences = packed.groupBy("sequence_id").agg(chunks)
    return sequences.select("sequence_id", ids.alias("ids"), *layout_cols)


def _iter_chunks(
    ids: np.ndarray, max_length: int
) -> Iterator[tuple[int, int, int, bytes]]:
    start = 0
    for chunk_index, end in enumerate(reversed(range(len(ids), 0, -max_length))):
        yield chunk_index, start, end - start, ids[start:end].tobytes()
        start = end


def _pack_group(group: pa.Table, max_length: int) -> pa.Table:
    """Bin-pack a group's chunks into sequences, each taking the id of its longest chunk."""
    group = group.sort_by([("length", "ascending"), ("sequence_id", "ascending")])
    bins = pack_sizes(group["length"].to_pylist(), max_length)
    sizes = np.concatenate(bins)
    counts = [len(bin_sizes) for bin_sizes in bins]
    packed = group.take(np.argsort(np.argsort(sizes, kind="stable")))
    bin_starts = np.repeat(np.cumsum(counts) - counts, counts)
    offsets = np.cumsum(sizes) - sizes
    layout = {
        "sequence_id": packed["sequence_id"].take(bin_starts),
        "offset": offsets - offsets[bin_starts],
    }
    return pa.table(
        {name: layout.get(name, packed[name]) for name in packed.column_names}
    )
