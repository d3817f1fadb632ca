"""Bounded, deterministic stratified sampling of labelled texts for training the classifiers."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.texts import decode_utf8
from candlemill.operators.groups import broadcast_if_small
from candlemill.sources.stored import materialize

# Skip texts larger than this fraction of a label's byte budget, so they do not crowd out the rest.
_MAX_TEXT_BUDGET_FRACTION = 1 / 8


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of texts and total bytes to sample, split evenly across labels."""

    texts: int = 8_000
    text_bytes: int = 24 * 2**20


@dataclass(frozen=True)
class Examples:
    """The distinct sampled texts for one label and the number of documents they represent."""

    texts: list[str]
    population: int

    @property
    def weight(self) -> float:
        """The number of labelled documents per sampled text."""
        return self.population / max(len(self.texts), 1)


NO_EXAMPLES = Examples([], 0)


def sample_by_label(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> dict[object, Examples]:
    """Sample full texts from ``docs(doc_id, text)`` for each label in ``labels(doc_id, label)``.

    The sampling order depends only on the ids. Null ids, null labels and empty texts are ignored.
    If an id has multiple labels or texts, the greatest is used.
    """
    doc_labels = labels.select("doc_id", "label").dropna().groupBy("doc_id")
    doc_ids_df = docs.select("doc_id").distinct()
    doc_labels = materialize(
        doc_labels.agg(F.max("label").alias("label")).join(doc_ids_df, "doc_id", "semi")
    )
    label_counts = dict(
        doc_labels.groupBy("label").count().limit(limit.texts + 1).collect()
    )
    if len(label_counts) > limit.texts:
        raise ValueError(
            f"There are more distinct labels than the {limit.texts} texts to sample"
        )
    if not label_counts:
        return {}

    sampled_df = _sample_ids(doc_labels, label_counts, limit.texts // len(label_counts))
    sampled_df = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_df, limit.texts), "doc_id"
    )
    limited_df = _limit_to_byte_budget(
        sampled_df, limit.text_bytes // len(label_counts)
    )
    texts_by_label: dict[object, dict[str, None]] = {}
    for label, _, text in sorted(limited_df.collect()):
        texts_by_label.setdefault(label, {})[decode_utf8(text)] = None
    return {
        label: Examples(list(texts_by_label[label]), label_counts[label])
        for label in texts_by_label
    }


def _sample_ids(
    doc_labels: DataFrame, label_counts: dict[object, int], quota: int
) -> DataFrame:
    """Select the ``quota`` ids with the smallest hashes per label, storing the hash as ``lot``.

    A hash threshold first filters each label down to about twice the quota, regardless of its size.
    """
    fractions = {
        label: (2 * quota + 50) / count for label, count in label_counts.items()
    }
    hashed_df = doc_labels.withColumn("lot", F.xxhash64("doc_id"))
    return _take_within_budget(
        hashed_df.filter(F.col("lot") / 2.0**64 + 0.5 <= _lookup_by_label(fractions)),
        F.lit(1),
        quota,
    )


def _limit_to_byte_budget(sampled_df: DataFrame, budget: int) -> DataFrame:
    text_bytes = F.octet_length("text")
    eligible_df = sampled_df.filter(
        text_bytes.between(1, int(budget * _MAX_TEXT_BUDGET_FRACTION))
    )
    texts_df = eligible_df.groupBy("label", "lot").agg(
        F.max("text").cast("binary").alias("text")
    )
    return _take_within_budget(materialize(texts_df), text_bytes, budget)


def _take_within_budget(
    candidates_df: DataFrame, cost: Column, budget: int
) -> DataFrame:
    """Keep each label's rows in ``lot`` order while their cumulative cost is within ``budget``.

    Only labels, hashes and costs are collected to the driver to find each label's cutoff. This
    avoids shuffling all of a label's rows to a single task.
    """
    cumulative_costs, cutoffs = Counter(), {}
    for label, id_hash, row_cost in sorted(
        candidates_df.select("label", "lot", cost).collect()
    ):
        cumulative_costs[label] += row_cost
        if cumulative_costs[label] <= budget:
            cutoffs[label] = id_hash
    return (
        candidates_df.filter(F.col("lot") <= _lookup_by_label(cutoffs))
        if cutoffs
        else candidates_df.limit(0)
    )


def _lookup_by_label(mapping: dict[object, float]) -> Column:
    labels, values = (
        F.array(*map(F.lit, items)) for items in (mapping, mapping.values())
    )
    return F.map_from_arrays(labels, values)[F.col("label")]
