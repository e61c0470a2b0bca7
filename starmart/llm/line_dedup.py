"""Corpus-wide removal of exact and near-duplicate lines.

Lines are split on line feeds and compared as sets of words. Words are delimited by spaces, tabs and
carriage returns, and are not normalized. A line is dropped if its Jaccard similarity with any
earlier line reaches the threshold, even if that line is also dropped. Lines are ordered by
``doc_id``, nulls first, then by position in the document.

Three steps keep the cost roughly linear even if one line makes up a third of the corpus. Identical
sets are deduplicated to their first occurrence. Each remaining set is compared with a few cluster
leaders, which resolves nearly all of a large cluster. An exact similarity join handles the rest.
Words are compared by 64-bit hash. No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import nest_metadata, document_key, unnest_metadata
from starmart.llm.set_join import JaccardBounds, PrefixIndex
from starmart.llm.spans import let
from starmart.llm.word_sets import distinct_word_hashes, has_words, build_line_word_sets
from starmart.operators.lookup import HotKeys, Lookup
from starmart.operators.ranking import first_per_key
from starmart.session import materialize_as_table

JACCARD_THRESHOLD = 0.8


def remove_repeated_lines(
    documents: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Remove duplicate lines from ``text``, preserving all other columns of ``documents``.

    Blank lines are always kept, so null and empty texts are unchanged. A document that loses all
    its words is dropped. Rows with equal id and text count as one document and keep the same lines.
    """
    df = _with_kept_lines(documents, threshold)
    retained = df.filter(
        F.isnotnull("kept") | ~has_words(F.col("text")).eqNullSafe(True)
    )
    return unnest_metadata(
        retained.withColumn("text", F.array_join("left", "\n")), documents
    )


def deduplicate_lines_with_stats(
    documents: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and the deduplicated ``text`` for every row.

    A null text stays null and has no lines. See :func:`remove_repeated_lines` for the other cases.
    """
    df = _with_kept_lines(documents.select("doc_id", "text"), threshold)
    num_lines, num_kept = (
        F.zeroifnull(F.array_size(name)).cast("bigint") for name in ("lines", "left")
    )
    return df.select(
        "doc.doc_id",
        num_lines.alias("n_lines"),
        (num_lines - num_kept).alias("n_removed"),
        F.array_join("left", "\n").alias("text"),
    )


def find_first_occurrences(
    documents: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Return ``doc`` and zero-based ``line_no`` for each non-blank line with no earlier match."""
    jaccard = JaccardBounds.at_least(threshold)
    texts = documents.select(document_key(), "text")
    word_sets = _deduplicate_word_sets(build_line_word_sets(texts), jaccard)
    hot_keys = HotKeys(texts, "doc")

    def find_duplicates(pairs: DataFrame) -> Lookup:
        duplicate_ids = _verify_candidate_pairs(
            materialize_as_table(pairs), word_sets, texts, hot_keys, jaccard
        )
        return Lookup(
            duplicate_ids.distinct().withColumn("is_settled", F.lit(True)), "set_id"
        )

    index = PrefixIndex(word_sets.withColumn("order", F.col("doc.doc_id")), jaccard)
    leader_duplicates = find_duplicates(index.pairs_with_leaders())
    other_duplicates = find_duplicates(index.candidates(leader_duplicates))
    return other_duplicates.join(
        leader_duplicates.join(word_sets, "anti"), "anti"
    ).select("doc", "line_no")


def _deduplicate_word_sets(lines: DataFrame, jaccard: JaccardBounds) -> DataFrame:
    """Materialize the position and summary of each word set's first line, without its text."""
    summaries = lines.select("*", *jaccard.summary(F.col("codes"), F.col("size"))).drop(
        "codes"
    )
    deduplicated = first_per_key(
        summaries, ["set_hash", "bitmap"], ["doc", "line_no"]
    ).drop("set_hash")
    with_ids = deduplicated.withColumn("set_id", F.monotonically_increasing_id())
    return materialize_as_table(with_ids, dictionary=False)


def _verify_candidate_pairs(
    pairs: DataFrame,
    word_sets: DataFrame,
    texts: DataFrame,
    hot_keys: HotKeys,
    jaccard: JaccardBounds,
) -> DataFrame:
    """Return the later line's ``set_id`` for each pair whose full word sets meet the threshold."""
    unpivoted = F.stack(F.lit(2), "one", F.lit(True), "other", F.lit(False)).alias(
        "set_id", "is_first"
    )
    side_flags = F.bool_or("is_first").alias("is_one"), F.bool_or(
        ~F.col("is_first")
    ).alias("is_other")
    set_ids = Lookup(
        pairs.select(unpivoted).groupBy("set_id").agg(*side_flags), "set_id"
    )
    hashed_lines = _with_word_hashes(
        set_ids.join(word_sets.select("set_id", "doc", "line_no"), "inner"),
        texts,
        hot_keys,
    )
    if hashed_lines.count() > set_ids.table.count():
        hashed_lines = materialize_as_table(hashed_lines.distinct())
    joined = pairs
    position = F.struct("doc", "line_no", "set_id")
    for side in pairs.columns:
        side_lines = hashed_lines.filter(f"is_{side}").select(
            "set_id", position, "words"
        )
        lookup = Lookup(
            side_lines.toDF(side, f"{side}_place", f"{side}_words"), side, stored=True
        )
        joined = lookup.join(
            joined, "inner", HotKeys(pairs, side, spread_by=pairs.columns)
        )
    later_id = F.greatest("one_place", "other_place")["set_id"].alias("set_id")
    return joined.filter(
        jaccard.holds(F.col("one_words"), F.col("other_words"))
    ).select(later_id)


def _with_word_hashes(
    positions: DataFrame, texts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add each line's hashed ``words`` to ``positions``, once per matching row of ``texts``."""

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda pos: pos.withField("line", lines[pos["line_no"]])
        )

    position_list = F.collect_list(F.struct("*").dropFields("doc")).alias("wanted")
    matched_docs = Lookup(positions.groupBy("doc").agg(position_list), "doc").join(
        texts, "inner", hot_keys
    )
    selected_lines = matched_docs.select(
        "doc", F.inline(let(F.split("text", "\n"), attach_line_text))
    )
    hashes = distinct_word_hashes(F.col("line"))
    return materialize_as_table(
        selected_lines.withColumn("words", hashes).drop("line"), dictionary=False
    )


def _with_kept_lines(documents: DataFrame, threshold: float) -> DataFrame:
    """Nest the metadata and add ``lines``, ``kept`` line numbers and ``left`` (kept or blank)."""
    first_occurrences = find_first_occurrences(documents, threshold)
    kept_lookup = Lookup(
        first_occurrences.groupBy("doc").agg(F.collect_list("line_no").alias("kept")),
        "doc",
    )
    blank_indices = F.transform("lines", lambda line, i: F.when(~has_words(line), i))
    kept_indices = F.sort_array(
        F.concat(F.coalesce("kept", F.array()), F.array_compact(blank_indices))
    )
    df = kept_lookup.join(nest_metadata(documents)).withColumn(
        "lines", F.split("text", "\n")
    )
    return df.withColumn("left", F.transform(kept_indices, lambda i: F.col("lines")[i]))
