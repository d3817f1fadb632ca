"""Test that source mixing keeps each source within one block of its target share at every slot."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import mixing, queries
from tests.comparing import collect_rows
from tests.llm.corpora import table, write_corpus


def make_docs_by_source(doc_counts: dict[str | None, int]) -> list[tuple]:
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [(doc_id, "text", None, source) for doc_id, source in enumerate(sources)]


def assert_proportional_mix(source_order: list, weights: dict) -> None:
    counts = Counter()
    for num_slots, source in enumerate(source_order, start=1):
        counts[source] += 1
        assert all(
            abs(counts[name] - weight * num_slots) < 1
            for name, weight in weights.items()
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_schedule_stays_within_one_block_of_target(shares):
    slots_by_source = mixing.earliest_deadline_first(shares)

    source_by_slot = {
        slot: source for source, slots in enumerate(slots_by_source) for slot in slots
    }
    weights = {
        source: Fraction(share, sum(shares)) for source, share in enumerate(shares)
    }
    assert_proportional_mix(
        [source_by_slot[slot] for slot in range(sum(shares))], weights
    )


def test_integer_shares_are_exact_for_simple_ratios_and_rounded_otherwise():
    assert mixing.to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert mixing.to_integer_shares([1, 2**0.5, 3**0.5]) == [2412, 3411, 4177]


def test_blocks_are_scheduled_within_windows_until_source_is_exhausted(spark):
    docs = table(
        spark, "documents", make_docs_by_source({"web": 400, "books": 60, "code": 90})
    )
    weights = {"web": Fraction(1, 2), "books": Fraction(3, 10), "code": Fraction(1, 5)}

    rows = mixing.with_mix_schedule(docs, weights, mixing.BlockConfig(rows=3)).collect()

    assert sorted(row.doc_id for row in rows) == list(range(550))
    assert all(row.release <= row.slot < row.deadline for row in rows)
    block_sizes = Counter((row.slot, row.source) for row in rows if row.in_mix)
    assert set(block_sizes.values()) == {3}
    assert [slot for slot, _ in sorted(block_sizes)] == list(range(len(block_sizes)))
    assert_proportional_mix([source for _, source in sorted(block_sizes)], weights)
    assert all(row.in_mix for row in rows if row.source == "books")

    slot_by_doc = {row.doc_id: row.slot for row in rows if row.in_mix}
    mixed_df = mixing.mixed(docs.repartition(5), weights, mixing.BlockConfig(rows=3))
    assert [slot_by_doc[row.doc_id] for row in mixed_df.collect()] == sorted(
        slot_by_doc.values()
    )


def test_excludes_unweighted_sources_and_ignores_missing_sources(spark):
    docs = table(
        spark,
        "documents",
        make_docs_by_source({"web": 8, "spam": 2, "other": 1, None: 1}),
    )

    schedule_df = mixing.with_mix_schedule(docs, {"web": 1, "spam": 0, "absent": 5})

    assert Counter(collect_rows(schedule_df.select("source", "weight", "in_mix"))) == {
        ("web", 1.0, True): 8,
        ("spam", 0.0, False): 2,
        ("other", 0.0, False): 1,
        (None, 0.0, False): 1,
    }


def test_default_weights_downweight_large_sources_and_cap_tiny_ones(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=make_docs_by_source({"web": 792, None: 198, "tiny": 10})
    )

    weights_df = (
        queries.source_mix(spark, data_dir).select("source", "weight").distinct()
    )

    expected = {"web": 0.98 * 2 / 3, None: 0.98 / 3, "tiny": 0.02}
    assert dict(collect_rows(weights_df)) == pytest.approx(expected)


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="not negative"):
        mixing.mixed(table(spark, "documents", []), {"web": -1})


def test_tiny_weight_extends_schedule_period(spark):
    docs = spark.range(120_003).selectExpr(
        "id AS doc_id", "if(id < 3, 'rare', 'web') AS source"
    )

    schedule_df = mixing.with_mix_schedule(
        docs, {"web": 40_000, "rare": 1}, mixing.BlockConfig(rows=1)
    )

    in_window_df = schedule_df.filter("in_mix AND release <= slot AND slot < deadline")
    assert dict(collect_rows(in_window_df.groupBy("source").count())) == {
        "web": 120_000,
        "rare": 3,
    }


@given(st.lists(st.floats(1e-5, 1), min_size=1, max_size=8))
def test_no_weight_rounds_to_zero(weights):
    shares = mixing.to_integer_shares(weights)

    assert min(shares) >= 1
    targets = [weight / sum(weights) for weight in weights]
    assert [share / sum(shares) for share in shares] == pytest.approx(targets, abs=1e-4)


def test_rejects_weight_too_small_for_max_period():
    with pytest.raises(ValueError, match="pool its source"):
        mixing.to_integer_shares([1, 1e-7])


def test_negligible_source_is_pooled_with_next_smallest_source(spark):
    source_expr = "CASE WHEN id = 0 THEN 'stray' WHEN id < 10000 THEN 'books' ELSE 'web' END AS source"

    weights = mixing.tempered_weights(spark.range(50_000).selectExpr(source_expr))

    assert weights == pytest.approx({"web": 2 / 3, None: 1 / 3})
