"""Build per-line word sets, ordered rarest first, using native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.set_join import RANK_SHIFT
from starmart.llm.spans import let
from starmart.session import materialize_as_table

# Words are counted in 2 ** RARITY_BITS hash buckets. Collisions overestimate a word's frequency.
RARITY_BITS = 20

_BUCKET_MASK = (1 << RARITY_BITS) - 1
_SLOT_BITS = 4


def distinct_word_hashes(line: Column) -> Column:
    """Return the 64-bit hashes of the distinct words in a line."""
    # Splitting on a single literal character is several times faster than splitting on a regex.
    is_space_delimited = ~line.contains("\t") & ~line.contains("\r")
    tokens = F.when(is_space_delimited, F.split(line, " ")).otherwise(
        F.split(line, "[ \t\r]")
    )
    hashes = F.transform(tokens, lambda token: F.xxhash64(token))
    return F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))


def has_words(text: Column) -> Column:
    """Check whether a line or document contains at least one word."""
    # Most lines start with a word, so the comparison usually short-circuits the regex.
    return (text >= "!") | text.rlike(r"[^ \t\r\n]")


def build_line_word_sets(texts: DataFrame) -> DataFrame:
    """Explode ``doc`` and ``text`` rows into one word set per non-blank line.

    Returns ``doc``, ``line_no``, the set's ``size``, ``set_hash`` and ``bitmap``, and its ``codes``
    in ascending order. Each code packs a word's frequency rank (twice the log of its corpus count)
    into the high bits and its hash into the low bits.
    """
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    hashes = distinct_word_hashes(F.col("line"))

    def encode_word(ranks: Column, word_hash: Column) -> Column:
        rank = ranks[word_hash.bitwiseAND(_BUCKET_MASK)].cast("bigint")
        hash_bits = F.shiftrightunsigned(word_hash, 64 - RANK_SHIFT)
        # Spark sorts an array much faster when its elements are non-nullable.
        return F.coalesce(F.shiftleft(rank, RANK_SHIFT).bitwiseOR(hash_bits), F.lit(0))

    codes = let(
        "ranks", lambda ranks: F.transform(hashes, lambda x: encode_word(ranks, x))
    )
    bitmap = (
        "aggregate(codes, 0L, (bits, code) -> bits ^ (1L << int(code & 63))) AS bitmap"
    )
    # A lambda cannot reference a subquery directly, so use a column that Spark later inlines.
    return (
        lines.filter(has_words(F.col("line")))
        .withColumn("ranks", _build_rank_table(texts).scalar())
        .select("doc", "line_no", F.sort_array(codes).alias("codes"))
        .selectExpr("*", "size(codes) AS size", "xxhash64(codes) AS set_hash", bitmap)
    )


def _build_rank_table(texts: DataFrame) -> DataFrame:
    """Build a single-row table with the frequency rank of every hash bucket.

    Any word ordering gives the same final result, so there is no need to split on tabs here.

    Buckets are grouped into blocks, with one counter per bucket. This leaves few enough groups to
    fit Spark's fast aggregation hash map, reduces shuffled rows, and keeps counters in table order.
    """
    slots = range(1 << _SLOT_BITS)
    num_blocks = 1 << (RARITY_BITS - _SLOT_BITS)
    bucket = F.xxhash64("word").bitwiseAND(_BUCKET_MASK).cast("int").alias("bucket")
    words = F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")
    buckets = texts.select(F.explode(words).alias("word")).select(bucket)
    block_slots = buckets.selectExpr(
        f"bucket >> {_SLOT_BITS} AS block", f"bucket & {slots[-1]} AS slot"
    )
    counts = (F.count_if(F.col("slot") == slot) for slot in slots)
    ranks = F.array(*((2 * F.log2(count + 1)).cast("tinyint") for count in counts))
    observed_ranks = block_slots.groupBy("block").agg(ranks.alias("ranks"))
    # Fill in missing blocks after counting: an earlier union would move the count out of the
    # scan's codegen stage.
    default_ranks = texts.sparkSession.range(num_blocks).selectExpr(
        "id", f"array_repeat(0Y, {len(slots)})"
    )
    return materialize_as_table(
        observed_ranks.union(default_ranks)
        .groupBy("block")
        .agg(F.max("ranks").alias("ranks"))
        .agg(
            F.flatten(F.sort_array(F.collect_list(F.struct("*")))["ranks"]).alias(
                "ranks"
            )
        )
    )
