"""Approximate nearest neighbours by greedy graph search, and recall against brute force.

Each query keeps a *beam* of the best nodes found so far. On each hop it is routed to the blocks of
the unvisited nodes in its beam, scores their neighbours and updates the beam. A query converges
when a hop leaves its top results unchanged. All queries advance together, so a hop is one Spark job.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm import embeddings
from candlemill.llm.embeddings import (
    LINKS_SCHEMA,
    node_block_id,
    top_n_per_group,
    flatten_lists,
    to_link_lists,
    get_parent_indices,
    salted_cogroup,
)
from candlemill.llm.neighbour_graph import NeighbourGraph, NeighbourhoodBlock
from candlemill.operators.groups import salted_left_join
from candlemill.sources.stored import IterationCheckpoint, materialize

_SCORE_BATCH_SIZE = 2**22


@dataclass(frozen=True)
class Search:
    """The beam width and the number of entry points. A wider beam improves recall but is slower.

    A block visited by more than ``visits_per_task`` queries in one hop is replicated across tasks.
    """

    beam: int = 128
    entry_points: int = 32
    visits_per_task: int = 8_192


def nearest_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int, config: Search = Search()
) -> DataFrame:
    """Find the approximate top ``k`` rows by inner product for ``queries(query_id, embedding)``.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, which is computed in
    double precision from the original vectors. Ties go to the smaller id. A query never matches the
    row with its own id, and returns all rows if there are no more than ``k``. Queries that would be
    invalid as index rows return no results.
    """
    spark = queries.sparkSession
    beam_width = max(config.beam, 2 * k)
    has_improved = F.arrays_overlap("newcomers", F.slice("links.node", 1, k + 1))
    next_frontier = F.when(has_improved, F.col("newcomers"))
    with embeddings.prompt_shuffle_cleanup(spark):
        valid_queries = materialize(_get_valid_queries(graph, queries))
        checkpoint = IterationCheckpoint(spark)
        searches = checkpoint.replace(
            _init_searches(graph, valid_queries, config.entry_points)
        )
        while not searches.filter("size(newcomers) > 0").isEmpty():
            candidates = _expand_frontier(
                graph, searches, beam_width, config.visits_per_task
            )
            updated = embeddings.with_top_links(
                searches, candidates, "query_id", beam_width
            )
            searches = checkpoint.replace(
                updated.withColumn("newcomers", next_frontier)
            )
    return _rank_top_k(
        _rescore_candidates(graph, searches.join(valid_queries, "query_id"), k), k
    )


def exact_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int, queries_per_pass: int = 4_096
) -> DataFrame:
    """Compute the ground truth for ``nearest_neighbours`` with one full scan per query batch."""
    valid_queries = materialize(_get_valid_queries(graph, queries))
    num_passes = max(1, math.ceil(valid_queries.count() / queries_per_pass))
    result = None
    for i in range(num_passes):
        batch = valid_queries.filter(
            node_block_id(F.col("query_id"), num_passes) == i
        ).toArrow()
        nearest = materialize(_rank_top_k(_top_k_per_batch(graph, batch, k + 1), k))
        result = nearest if result is None else result.union(nearest)
    return result


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were found, or 1 if there are none."""
    hits = approximate.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left").fillna(0.0, "hit")
    return joined.agg(F.coalesce(F.avg("hit"), F.lit(1.0))).first()[0]


def _get_valid_queries(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    valid = embeddings.get_valid_vectors(queries, "query_id")
    return valid.filter(F.size("embedding") == graph.dimensions)


def _rescore_candidates(
    graph: NeighbourGraph, searches: DataFrame, k: int
) -> DataFrame:
    """Expand each beam's top nodes into their rows and rescore them on the original vectors."""
    top_nodes = F.explode(F.slice("links.node", 1, 2 * k)).alias("node")
    candidates = searches.select(
        "query_id", F.col("embedding").alias("query"), top_nodes
    )
    # Only the first k + 1 of a node's duplicate vectors can appear in any query's results.
    duplicates = top_n_per_group(graph.rows, k + 1, "node", "vec_id").groupBy("node")
    duplicates = duplicates.agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("copies")
    )
    pairs = salted_left_join(candidates, duplicates, "node", "query_id")
    product = "zip_with(query, embedding, (a, b) -> double(a) * double(b))"
    return pairs.select("query_id", "query", F.inline("copies")).selectExpr(
        "query_id",
        "vec_id",
        f"aggregate({product}, 0D, (total, x) -> total + x) AS score",
    )


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    without_self = scored.filter("query_id <> vec_id")
    nearest = top_n_per_group(without_self, k, "query_id", F.desc("score"), "vec_id")
    return nearest.select("query_id", "rank", "vec_id", "score")


def _init_searches(
    graph: NeighbourGraph, queries: DataFrame, entry_points: int
) -> DataFrame:
    """Start each search at pseudo-random entry points, plus the query's own vector if indexed."""
    nodes = graph.rows.filter("vec_id = node").select("content", "node")
    entries = [
        row.node for row in nodes.orderBy("content").limit(entry_points).collect()
    ]
    frontier = F.array_union(
        F.lit(entries).cast("array<bigint>"), F.array_compact(F.array("node"))
    )
    hashed = queries.withColumn("content", embeddings.content_hash(F.col("embedding")))
    return salted_left_join(hashed, nodes, "content", "query_id").select(
        "query_id",
        embeddings.serialize_vectors(F.col("embedding")).alias("vector"),
        F.array().cast(LINKS_SCHEMA).alias("links"),
        frontier.alias("newcomers"),
    )


def _expand_frontier(
    graph: NeighbourGraph, searches: DataFrame, beam_width: int, visits_per_task: int
) -> DataFrame:
    """Return the neighbours of each query's frontier nodes that could improve its beam."""
    min_score = F.coalesce(
        F.get("links.score", beam_width - 1), F.lit(-math.inf)
    ).alias("floor")
    blocks = F.transform("newcomers", lambda node: node_block_id(node, graph.blocks))
    visits = searches.select(
        "*", min_score, F.explode(F.array_distinct(blocks)).alias("block")
    )
    hubs = F.filter(
        "newcomers", lambda node: node_block_id(node, graph.blocks) == F.col("block")
    )
    visits = visits.select("block", "query_id", "vector", "floor", hubs.alias("hubs"))

    def score_neighbours(queries: pa.Table, block_rows: pa.Table) -> pa.Table:
        block = NeighbourhoodBlock(block_rows)
        hub_idx = np.searchsorted(block.hubs, flatten_lists(queries["hubs"]))
        frontiers = np.split(
            hub_idx, np.flatnonzero(np.diff(get_parent_indices(queries["hubs"]))) + 1
        )
        query_vectors = embeddings.deserialize_vectors(queries["vector"]).astype(
            np.float64
        )
        nodes, scores = [], []
        for query, threshold, frontier in zip(
            query_vectors, queries["floor"].to_numpy(), frontiers, strict=True
        ):
            slots = np.sort(block.slots[frontier], axis=None)
            slots = slots[np.diff(slots, prepend=-1) > 0]
            score = np.einsum("ij,j->i", block.vectors[slots].astype(np.float64), query)
            eligible = np.flatnonzero(score >= threshold)
            top_idx = eligible[np.argsort(-score[eligible], kind="stable")[:beam_width]]
            nodes.append(block.nodes[slots[top_idx]])
            scores.append(score[top_idx])
        parents = np.repeat(np.arange(len(nodes)), list(map(len, nodes)))
        candidates = to_link_lists(
            parents, len(nodes), np.concatenate(nodes), np.concatenate(scores)
        )
        return pa.table({"query_id": queries["query_id"], "offered": candidates})

    num_tasks = F.count("*") / visits_per_task
    cogrouped = salted_cogroup(
        visits, graph.pages, "block", graph.blocks, num_tasks, "query_id"
    )
    return cogrouped.applyInArrow(
        score_neighbours, f"query_id bigint, offered {LINKS_SCHEMA}"
    )


def _top_k_per_batch(graph: NeighbourGraph, queries: pa.Table, k: int) -> DataFrame:
    query_ids = queries["query_id"].to_numpy()
    query_vectors = (
        flatten_lists(queries["embedding"])
        .astype(np.float64)
        .reshape(len(queries), graph.dimensions)
    )
    chunk_size = _SCORE_BATCH_SIZE // max(len(queries), 1) + 1

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                rows = batch[offset : offset + chunk_size].sort_by("vec_id")
                vectors = (
                    flatten_lists(rows["embedding"])
                    .astype(np.float64)
                    .reshape(len(rows), -1)
                )
                scores = np.einsum("qd,nd->qn", query_vectors, vectors)
                top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                yield pa.record_batch(
                    {
                        "query_id": np.repeat(query_ids, top_idx.shape[1]),
                        "vec_id": rows["vec_id"].to_numpy()[top_idx].ravel(),
                        "score": np.take_along_axis(scores, top_idx, axis=1).ravel(),
                    }
                )

    rows = graph.rows.select("vec_id", "embedding")
    return rows.mapInArrow(
        score_batches, "query_id bigint, vec_id bigint, score double"
    )
