"""Convert order updates into a changelog of inserts and retractions for incremental aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.warehouse.orders import VERSION

# Columns that identify an order version, in order of precedence.
VERSION_KEY = ("order_id", *VERSION)

# Number of hash buckets used to deduplicate orders within a micro-batch. Buckets are stateless.
_NUM_BUCKETS = 1024


def signed_changes(versions: DataFrame) -> DataFrame:
    """Return the changelog for each micro-batch of a stream of order ``versions``.

    The result has the columns of ``versions`` plus ``sign``: 1 for an order's new latest version
    and -1 for the version it supersedes. Duplicates and late older versions emit no rows.

    The state store holds one version of an order per batch in which it appeared, so a batch only
    touches its own orders, however long the stream has run. The result must be computed once per
    batch, in update mode.
    """
    # The timestamp is constant within a batch. Negating it ranks the earliest duplicate first.
    batch_marker = -F.unix_micros(F.current_timestamp())
    candidate = F.struct(
        *VERSION, batch_marker.alias("batch"), F.struct("*").alias("row")
    )
    sorted_candidates = F.sort_array(F.collect_list("offer"), asc=False)
    return (
        _latest_in_batch(versions)
        .select("order_id", candidate.alias("offer"))
        .groupBy("order_id")
        .agg(F.slice(sorted_candidates, 1, 2).alias("offers"))
        .filter(F.col("offers")[0]["batch"] == batch_marker)
        .select(F.posexplode("offers.row").alias("place", "row"))
        .select("row.*", F.when(F.col("place") == 0, 1).otherwise(-1).alias("sign"))
    )


def _latest_in_batch(versions: DataFrame) -> DataFrame:
    """Return each order's latest version per micro-batch; an aggregation would span batches."""

    # Both functions are nested so they are pickled by value for executors without this package.
    def get_latest_versions(table: pa.Table) -> pa.Table:
        ranked = table.sort_by([(name, "descending") for name in VERSION])
        return ranked.take(
            pc.index_in(pc.unique(ranked["order_id"]), ranked["order_id"])
        )

    def deduplicate_batches(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            yield from get_latest_versions(pa.table(record_batch)).to_batches()

    return (
        versions.mapInArrow(deduplicate_batches, versions.schema)
        .groupBy(F.pmod(F.xxhash64("order_id"), F.lit(_NUM_BUCKETS)))
        .applyInArrow(get_latest_versions, versions.schema)
    )
