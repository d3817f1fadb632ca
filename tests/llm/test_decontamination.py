"""Test the FM-index and benchmark matching against a brute-force sliding window search."""

import random
import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import decontamination, queries
from candlemill.llm.decontamination import MatchConfig
from candlemill.llm.fm_index import FmIndex
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import prose, table


def tokenize(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowercased))


def brute_force(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        size = min(len(item_tokens), 10)
        ngrams = {
            item_tokens[n : n + size] for n in range(len(item_tokens) - size + 1)
        } - {()}
        for start in range(len(tokens)):
            if tokens[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(tokens), len(matched_positions), sorted(matched_ids - {None})


@settings(deadline=None)
@given(st.data(), st.lists(st.sampled_from([1, 2, 3, 700]), min_size=1, max_size=120))
def test_fm_index_finds_all_occurrences(data, symbols):
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=4))
    index = FmIndex(np.array(symbols), sample_step=data.draw(st.integers(1, 20)))

    _, positions = index.occurrences(np.array([[*pattern, 0]]))

    expected = [
        n for n in range(len(symbols)) if symbols[n : n + len(pattern)] == pattern
    ]
    assert sorted(positions) == expected


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(shard_bytes=500, benchmark_bytes=500)],
    ids=["whole", "cut"],
)
def test_matches_are_independent_of_shard_and_block_size(spark, matching):
    rng = random.Random(5)
    passages = [prose(rng, 25).split() for _ in range(6)]
    items = [(str(i + 7), " ".join(words)) for i, words in enumerate(passages)]
    items += [items[0], ("twin", items[1][1]), ("short", "Élan 42"), (None, "no name")]
    items += [("blank", "?!"), ("void", None)]
    excerpts = [
        ", ".join(words[rng.randrange(8) : rng.randrange(9, 26)])
        for words in passages * 4
    ]
    texts = [
        f"{prose(rng, 9)} {excerpt.upper()}\n{rng.choice(excerpts)}"
        for excerpt in excerpts
    ]
    texts += [
        " ".join(passages[0][:5]),
        " ".join(passages[0][5:10]),
        "élan 42",
        "Élan_42 no-name",
    ]
    texts += [None, "", "...", f"{prose(rng, 30_000)} {items[2][1]}", "Élan 42 " * 500]

    docs = table(spark, "documents", enumerate(texts))
    benchmark = table(spark, "benchmark", items)
    result_df = decontamination.with_contamination(docs, benchmark, matching)

    expected = [
        (doc_id, *brute_force(text, items)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "n_words", "n_hit", "item_ids")),
        expected,
    )


def test_overlapping_matches_are_removed_as_one_span(spark):
    docs = table(
        spark,
        "documents",
        [(1, "😀 é: a b, c d. Keep a b c!"), (2, None), (3, "clean")],
    )
    benchmark = table(spark, "benchmark", [("first", "A B C"), ("second", "b c d")])

    result_df = decontamination.with_contamination(docs, benchmark)

    cleaned_df = result_df.select(
        "doc_id", decontamination.remove_spans(result_df.text, result_df.spans)
    )
    assert_same_rows(
        collect_rows(cleaned_df), [(1, "😀 é: . Keep !"), (2, None), (3, "clean")]
    )


def test_empty_benchmark_keeps_all_documents(spark):
    docs = table(spark, "documents", [(1, "some words"), (2, None)])

    assert (
        decontamination.drop_contaminated(docs, table(spark, "benchmark", [])).count()
        == 2
    )


def test_benchmark_overlap_matches_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall()

    assert_same_rows(
        collect_rows(queries.benchmark_overlap(spark, sample_dir)), expected
    )
