"""Test every operator and stage on edge-case rows, column name collisions and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from candlemill.llm import (
    decontamination,
    language,
    lexicon_fitting,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from candlemill.sources.folders import scratch_folder
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, write_corpus
from tests.parallel import run_in_parallel

# Output and intermediate column names used by the operators, plus one name that needs quoting.
COLLIDING_COLUMNS = [
    *[
        "row",
        "member",
        "copy",
        "salt",
        "hash",
        "stream",
        "position",
        "version",
        "address",
    ],
    *[
        "score",
        "Predicted",
        "language",
        "fingerprint",
        "spans",
        "slot",
        "shard",
        "blob",
        "rule",
    ],
    "a.b c",
]


def make_labels(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id", "nullif(doc_id, 4) % 2 AS label")


def scanned(docs: DataFrame) -> DataFrame:
    ledger = secret_scan.BlobLedger(
        docs.sparkSession, f"{scratch_folder(docs.sparkSession)}/blobs"
    )
    return secret_scan.scan_secrets(docs, ledger)


def judged_as_pages(docs: DataFrame) -> DataFrame:
    pages = docs.selectExpr(
        "*", "doc_id AS page_id", "'http://' || source AS url", "text AS html"
    )
    rules = url_filter.create_rule_table(docs.sparkSession, block=["web"])
    return url_filter.with_url_verdict(
        pages, rules, url_filter.extract_alias_links(pages)
    )


OPERATORS = {
    "schedule": lambda docs: mixing.with_mix_schedule(
        docs, mixing.tempered_weights(docs)
    ),
    "shards": lambda docs: sharding.with_shard(docs, max_bytes=30),
    "groups": simhash.near_duplicate_groups,
    "overlap": lambda docs: decontamination.with_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "secrets": scanned,
    "verdicts": judged_as_pages,
    "toxicity": lambda docs: toxicity.with_toxicity(
        docs, lexicon_fitting.fit_lexicon(docs, make_labels(docs))
    ),
    "languages": lambda docs: language.with_language(
        docs, language.fit_languages(docs, docs.selectExpr("doc_id", "lang AS label"))
    ),
    "scores": lambda docs: quality.with_quality(
        docs, quality.fit_quality(docs, make_labels(docs))
    ),
}

STAGES = dict(corpus_pipeline.STAGES)
ALL_IDS = [row[0] for row in EDGE_CASE_DOCUMENTS]
KEPT_IDS = {
    "quality": [4, None, 5, 5, 6, 6],
    "near_duplicates": [1, 4, None, 5, 6, 6],
    "decontamination": [1, 2, 3, 4, None, 6, 6],
}


def collect_result(spark, name: str, data_dir: str) -> tuple[list[str], list]:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.withColumns({column: F.lit("mine") for column in COLLIDING_COLUMNS})
    result_df = (
        OPERATORS[name](docs)
        if name in OPERATORS
        else STAGES[name](spark, docs, data_dir)
    )
    return result_df.columns, collect_rows(result_df)


@pytest.fixture(scope="module")
def odd_results(request, spark, tmp_path_factory):
    benchmark = [("item", "Mino kase")]
    tmp_dir = tmp_path_factory.mktemp("odd")
    data_dir = write_corpus(tmp_dir, documents=EDGE_CASE_DOCUMENTS, benchmark=benchmark)
    return run_in_parallel(request, lambda name: collect_result(spark, name, data_dir))


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"))
    return run_in_parallel(request, lambda name: collect_result(spark, name, data_dir))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(odd_results, name):
    columns, rows = odd_results[name].result()

    assert len({column.lower() for column in columns}) == len(columns)
    assert Counter(row[0] for row in rows) == Counter(ALL_IDS)
    for column in {"row", "salt", "a.b c"} & set(columns):
        assert {row[columns.index(column)] for row in rows} == {"mine"}


@pytest.mark.parametrize("name", KEPT_IDS)
def test_filter_stage_leaves_retained_rows_unchanged(odd_results, name):
    columns, rows = odd_results[name].result()

    assert columns == ["doc_id", "text", "lang", "source", *COLLIDING_COLUMNS]
    assert Counter(row[0] for row in rows) == Counter(KEPT_IDS[name])
    assert all(
        row[:4] in EDGE_CASE_DOCUMENTS and set(row[4:]) == {"mine"} for row in rows
    )


@pytest.mark.parametrize("name", ["mixing", "sharding"])
def test_mixing_and_sharding_cover_all_sources_without_duplicating_rows(
    odd_results, name
):
    _, rows = odd_results[name].result()

    assert {row[3] for row in rows} == {"web", "books", None}
    assert Counter(row[:4] for row in rows) <= Counter(EDGE_CASE_DOCUMENTS)


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_empty_input_returns_empty_result(empty_results, name):
    _, rows = empty_results[name].result()

    assert rows == []
