"""Deduplicate redelivered updates across micro-batches, no matter how late they arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.sources.keyed_table import KeyedTable


class SeenUpdates:
    """Track all update IDs seen so far in a compacted table versioned by batch ID."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = f"{folder}/seen_updates"
        self._ids = KeyedTable(
            spark, path, "update_id bigint", ["update_id"], order="update_id"
        )

    def first_arrivals(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Record and return distinct updates not seen in earlier batches. Idempotent on replay."""
        new_updates = updates.distinct()
        if batch_id > 0:
            id_range_filter = _build_id_range_filter(updates)
            seen_ids = self._ids.read_versioned(lambda ids: ids.filter(id_range_filter))
            new_updates = new_updates.join(
                seen_ids.filter(F.col("version") < batch_id), "update_id", "left_anti"
            )
        self._ids.upsert(new_updates, batch_id)
        return new_updates


def _build_id_range_filter(updates: DataFrame) -> Column:
    """Build a predicate of at most 65 ID ranges so min/max statistics can prune most of the table.

    IDs are assigned in arrival order, so most are just below the maximum. They are bucketed by log2
    of their distance from it, so an isolated old redelivery gets its own narrow range.
    """
    (max_id,) = updates.agg(F.max("update_id")).first()
    distance_bucket = F.floor(
        F.log2(F.lit(max_id).cast("double") - F.col("update_id") + 1)
    )
    id_ranges = (
        updates.groupBy(distance_bucket)
        .agg(F.min("update_id"), F.max("update_id"))
        .collect()
    )
    predicates = [
        f"update_id >= {low}L AND update_id <= {high}L" for _, low, high in id_ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")
