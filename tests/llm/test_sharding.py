"""Tests for sharding against a reference implementation that splits buckets recursively."""

import random
from collections import Counter

import pytest
import xxhash

from candlemill.llm import queries, sharding
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import table, write_corpus


def brute_force(sizes: dict[int, int], limit: int, prefix: str = "") -> dict[int, str]:
    if sum(sizes.values()) <= limit or len(sizes) == 1:
        return dict.fromkeys(sizes, f"h{prefix}")
    buckets = {"0": {}, "1": {}}
    for doc_id, size in sizes.items():
        id_hash = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
        buckets[f"{id_hash:064b}"[len(prefix)]][doc_id] = size
    return brute_force(buckets["0"], limit, f"{prefix}0") | brute_force(
        buckets["1"], limit, f"{prefix}1"
    )


@pytest.mark.parametrize("limit", [100, 5_000, 10**9])
def test_splits_only_buckets_above_size_limit(spark, limit):
    rng = random.Random(2)
    texts = {
        doc_id: "é" * rng.choice([0, 5, 30, 45, 400]) for doc_id in range(-100, 300)
    }
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}

    rows = sharding.with_shard(
        table(spark, "documents", texts.items()), limit
    ).collect()

    assert len(rows) == len(texts)
    assert {row.doc_id: row.shard for row in rows} == brute_force(sizes, limit)
    assert all(row.oversized == (sizes[row.doc_id] > limit) for row in rows)


def test_duplicate_and_null_ids_overflow_into_shards_within_limit(spark):
    docs = [(7, "x" * 30)] * 20 + [(None, "y" * 40)] * 9 + [(8, None), (9, "z" * 500)]

    rows = sharding.with_shard(table(spark, "documents", docs), 100).collect()

    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.n_bytes
    assert len(rows) == len(docs)
    assert [size for size in shard_sizes.values() if size > 100] == [500]


def test_writes_all_rows_with_one_file_per_shard(spark, tmp_path):
    docs = [(doc_id, f"text {doc_id}") for doc_id in range(60)]
    sharded = sharding.with_shard(table(spark, "documents", docs), 120)

    manifest = sharding.write_shards(sharded, str(tmp_path / "shards")).collect()

    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(collect_rows(stored.select("doc_id", "text")), docs)
    assert len(list(tmp_path.glob("shards/shard=*/part-*"))) == len(manifest) > 3
    assert max(shard.n_bytes for shard in manifest) <= 120


def test_small_corpus_fits_in_single_shard(spark, tmp_path):
    shards = queries.document_shards(
        spark, write_corpus(tmp_path, documents=[(1, "é"), (2,)])
    )

    sizes = shards.select("doc_id", "n_bytes", "shard")
    assert_same_rows(collect_rows(sizes), [(1, 2, "h"), (2, 0, "h")])
