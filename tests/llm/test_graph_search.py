"""Test graph-based nearest neighbour search against a brute-force reference."""

import math
from pathlib import Path

import numpy as np
import pytest

from candlemill.llm import graph_search, queries
from candlemill.llm.neighbour_graph import Descent, build_graph
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import table, write_corpus
from tests.parallel import run_in_parallel


def brute_force(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = {
            n: float(np.dot(vectors[query_id], vectors[n]))
            for n in vectors
            if n != query_id
        }
        top_k = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        neighbours += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, start=1)
        ]
    return neighbours


def recall_over_many_blocks(spark, _: Path) -> None:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1200, 12)) * rng.uniform(0.5, 2, (1200, 1))
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    embeddings_df = table(spark, "embeddings", vectors.items())
    query_df = embeddings_df.filter("vec_id < 60").selectExpr(
        "vec_id AS query_id", "embedding"
    )
    graph = build_graph(embeddings_df, Descent(degree=12, block_bytes=2**18, fan_in=3))

    search_config = graph_search.Search(beam=40, visits_per_task=25)
    approx_df = graph_search.nearest_neighbours(graph, query_df, 10, search_config)

    exact_df = graph_search.exact_neighbours(graph, query_df, 10, queries_per_pass=40)
    assert graph.blocks > 5
    assert_same_rows(collect_rows(exact_df), brute_force(vectors, list(range(60)), 10))
    assert graph_search.recall(approx_df, exact_df) >= 0.9
    assert graph_search.recall(exact_df.filter("rank <= 3"), exact_df) == pytest.approx(
        0.3
    )


def copies_and_ties_go_to_smaller_ids(spark, folder: Path) -> None:
    vectors = {
        n: [3.0, 0.0] if n % 3 == 0 else [1.0, float(n % 7 - 3)] for n in range(120)
    }

    result_df = queries.embedding_neighbours(
        spark, write_corpus(folder, embeddings=vectors.items())
    )

    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert_same_rows(
        collect_rows(result_df), brute_force(vectors, list(range(0, 120, 20)), 20)
    )


def unusable_vectors_take_no_part(spark, _: Path) -> None:
    vectors = {0: [1.0, 0.0], 1: [-2.0, 0.5], 2: [0.0, 4.0]}
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    rows = [
        *vectors.items(),
        (2, vectors[2]),
        (None, [9.0, 9.0]),
        *enumerate(invalid, start=3),
    ]
    embeddings_df = table(spark, "embeddings", rows).selectExpr(
        "*", "'x' AS node", "'x' AS score"
    )

    query_df = embeddings_df.withColumnRenamed("vec_id", "query_id")
    result_df = graph_search.nearest_neighbours(
        build_graph(embeddings_df), query_df, 20
    )

    assert_same_rows(collect_rows(result_df), brute_force(vectors, list(vectors), 20))


def an_empty_table_finds_nothing(spark, folder: Path) -> None:
    assert collect_rows(queries.embedding_neighbours(spark, write_corpus(folder))) == []


def a_lone_vector_finds_nothing(spark, folder: Path) -> None:
    data_dir = write_corpus(folder, embeddings=[(0, [1.0])])

    assert collect_rows(queries.embedding_neighbours(spark, data_dir)) == []


CASES = {
    case.__name__: case
    for case in (
        recall_over_many_blocks,
        copies_and_ties_go_to_smaller_ids,
        unusable_vectors_take_no_part,
        an_empty_table_finds_nothing,
        a_lone_vector_finds_nothing,
    )
}


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("vectors")
    return run_in_parallel(
        request, lambda name: CASES[name](spark.newSession(), root / name)
    )


@pytest.mark.parametrize("name", CASES)
def test_nearest_neighbour_search(checks, name):
    checks[name].result()
