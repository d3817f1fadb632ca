"""Build a k-nearest-neighbour graph by inner product using NN-descent.

A neighbour's neighbour is likely to be a neighbour too. Each iteration combines every node's
incoming and outgoing links into its *neighbourhood*, scores all pairs within each neighbourhood
(the local join), and keeps the top links per node. See Dong, Charikar and Li, "Efficient K-Nearest
Neighbor Graph Construction for Generic Similarity Measures" (2011).

Neighbourhoods have a bounded size and are partitioned into blocks, and every node is owned by one
*home* block. A block requests each vector it needs once, however many of its neighbourhoods contain
it, and receives one batch of vectors per home block. Candidate links are sent back in batches too.
An iteration therefore shuffles at most one vector per neighbourhood member, and fewer when there
are few blocks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import embeddings
from candlemill.llm.embeddings import (
    LINKS_SCHEMA,
    select_top_links,
    top_n_per_group,
    flatten_lists,
    to_link_lists,
    get_parent_indices,
)
from candlemill.operators.groups import with_group_minimum
from candlemill.sources.stored import IterationCheckpoint, materialize

_RANDOM_INIT_ROUNDS = 4
_TOP_CANDIDATES_PER_MEMBER = 2
_NEIGHBOURHOOD_BATCH_SIZE = 32

_GRAPH_SCHEMA = f"home bigint, node bigint, vector binary, links {LINKS_SCHEMA}, newcomers array<bigint>"
_VECTOR_BATCH_SCHEMA = "block bigint, home bigint, nodes array<bigint>, floors array<double>, vectors binary"
_CANDIDATE_BATCH_SCHEMA = """
    block bigint, home bigint, nodes array<bigint>, partners array<bigint>, scores array<double>"""


@dataclass(frozen=True)
class Descent:
    """NN-descent settings.

    ``degree`` is the number of links per node. The graph has converged once the fraction of new
    links is at most ``settled_share``. ``block_bytes`` limits the vector bytes a task needs for one
    block. Batches from more than ``fan_in`` blocks are merged in stages, with the same result.
    """

    degree: int = 48
    settled_share: float = 0.25
    block_bytes: int = 256 * 2**20
    fan_in: int = 4_096


@dataclass(frozen=True)
class NeighbourGraph:
    """A searchable index, stored as two tables in shared storage.

    ``rows`` has every indexed ``vec_id`` with its ``embedding``, ``content`` hash and ``node``;
    identical vectors share a node. In ``pages``, each ``block`` has rows listing a node's
    neighbourhood ``members``, and batch rows holding the ``vectors`` of all those members.
    """

    rows: DataFrame
    pages: DataFrame
    blocks: int
    dimensions: int


def build_graph(vectors: DataFrame, config: Descent = Descent()) -> NeighbourGraph:
    """Build a nearest-neighbour index over ``vectors(vec_id, embedding)``.

    Rows with a null id are dropped, as are vectors that are null, are all zeros, contain null or
    non-finite values, or differ from the most common length. For duplicate ids, the greatest vector
    is used. An empty input produces an empty index.
    """
    spark = vectors.sparkSession
    with embeddings.prompt_shuffle_cleanup(spark):
        rows, dimensions = _prepare_index_rows(vectors)
        serialized_vector = embeddings.serialize_vectors(F.col("embedding")).alias(
            "vector"
        )
        nodes = materialize(
            rows.filter("vec_id = node").select("node", serialized_vector)
        )
        num_nodes = nodes.count()
        vector_bytes = 4 * dimensions + 16
        neighbourhood_bytes = (2 * config.degree + 1) * vector_bytes
        num_blocks = max(
            1, math.ceil(num_nodes * neighbourhood_bytes / config.block_bytes)
        )

        home_block = embeddings.node_block_id(F.col("node"), num_blocks)
        graph = nodes.withColumns(
            {"home": home_block, "links": F.array().cast(LINKS_SCHEMA)}
        )
        neighbourhoods = _random_neighbourhoods(
            nodes, max(1, num_nodes // (2 * config.degree))
        )
        candidates_per_member, num_new_links = config.degree, math.inf
        graph_checkpoint = IterationCheckpoint(spark)
        neighbourhood_checkpoint = IterationCheckpoint(spark)
        fetcher = _VectorFetcher(
            spark, num_blocks, config.degree, config.block_bytes / vector_bytes
        )
        while num_new_links > config.settled_share * num_nodes * config.degree:
            candidates = _generate_candidates(
                fetcher.pages(neighbourhoods, graph),
                candidates_per_member,
                config.degree,
            )
            graph = graph_checkpoint.replace(
                _update_graph(graph, candidates, num_blocks, config)
            )
            neighbourhoods = neighbourhood_checkpoint.replace(
                _build_neighbourhoods(graph, config.degree)
            )
            candidates_per_member = _TOP_CANDIDATES_PER_MEMBER
            num_new_links = graph.agg(F.sum(F.size("newcomers"))).first()[0] or 0
        pages = materialize(fetcher.pages(neighbourhoods, graph))
        return NeighbourGraph(rows, pages, num_blocks, dimensions)


def _prepare_index_rows(vectors: DataFrame) -> tuple[DataFrame, int]:
    valid_df = materialize(embeddings.get_valid_vectors(vectors, "vec_id"))
    length_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts_df.orderBy(F.desc("count"), "length").first()
    dimensions = most_common.length if most_common else 0
    rows = valid_df.filter(F.size("embedding") == dimensions)
    rows = rows.withColumn("content", embeddings.content_hash(F.col("embedding")))
    return (
        materialize(with_group_minimum(rows, "node", "vec_id", ["content"])),
        dimensions,
    )


def _random_neighbourhoods(nodes: DataFrame, num_groups: int) -> DataFrame:
    """Assign the nodes to random groups over several rounds to initialize their links."""
    replicated_df = nodes.withColumn(
        "deal", F.explode(F.lit(list(range(_RANDOM_INIT_ROUNDS))))
    )
    group_id = F.expr(
        f"deal * {num_groups}L + pmod(xxhash64(deal, node), {num_groups}L)"
    )
    return (
        replicated_df.groupBy(group_id)
        .agg(F.sort_array(F.collect_list("node")))
        .toDF("node", "members")
    )


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Group each node with its neighbours and its ``degree`` closest reverse neighbours."""
    edges_df = graph.select(F.col("node").alias("source"), F.inline("links"))
    closest_df = top_n_per_group(edges_df, degree, "node", F.desc("score"), "source")
    incoming_df = closest_df.groupBy("node").agg(
        F.sort_array(F.collect_list("source")).alias("sources")
    )
    members_expr = "array_union(array_prepend(links.node, node), coalesce(sources, array())) AS members"
    return graph.join(incoming_df, "node", "left").selectExpr("node", members_expr)


class _VectorFetcher:
    """Fetches each block's member vectors. Skewed home blocks are salted across several tasks."""

    def __init__(
        self, spark: SparkSession, num_blocks: int, degree: int, vectors_per_task: float
    ) -> None:
        self._blocks = num_blocks
        self._floor = F.coalesce(F.get("links.score", degree - 1), F.lit(-math.inf))
        self._load = F.sum(F.size("nodes")) / vectors_per_task
        self._orders = IterationCheckpoint(spark)

    def pages(self, neighbourhoods: DataFrame, graph: DataFrame) -> DataFrame:
        """Return each block's neighbourhoods and batches of member vectors and score thresholds."""
        block_id = embeddings.node_block_id(F.col("node"), self._blocks)
        assigned_df = neighbourhoods.withColumn("block", block_id)
        members_df = assigned_df.repartition("block").select(
            "block", F.explode("members").alias("node")
        )
        by_home = members_df.distinct().groupBy("block", block_id.alias("home"))
        requests_df = self._orders.replace(
            by_home.agg(F.collect_list("node").alias("nodes"))
        )
        vectors_df = graph.select("home", "node", "vector", self._floor.alias("floor"))
        cogrouped = embeddings.salted_cogroup(
            requests_df, vectors_df, "home", self._blocks, self._load, "block"
        )
        return assigned_df.unionByName(
            cogrouped.applyInArrow(_serve_vector_requests, _VECTOR_BATCH_SCHEMA),
            allowMissingColumns=True,
        )


def _serve_vector_requests(orders: pa.Table, stock: pa.Table) -> pa.Table:
    """Add score thresholds and vectors from ``stock`` to one home block's requests (``orders``)."""
    stock = stock.sort_by("node")
    node_indices = np.searchsorted(
        stock["node"].to_numpy(), flatten_lists(orders["nodes"])
    )
    request_indices = get_parent_indices(orders["nodes"])
    thresholds = embeddings.to_list_array(
        request_indices, len(orders), pa.array(stock["floor"].to_numpy()[node_indices])
    )
    matrix = embeddings.deserialize_vectors(stock["vector"])
    offsets = thresholds.offsets.to_numpy() * np.int32(matrix[0].nbytes)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix[node_indices].ravel())]
    vectors = pa.Array.from_buffers(pa.binary(), len(orders), buffers)
    requests = orders.select(["block", "home", "nodes"])
    return requests.append_column("floors", thresholds).append_column(
        "vectors", vectors
    )


class NeighbourhoodBlock:
    """An in-memory block. ``slots`` has one row of member indices per hub node, padded with -1."""

    def __init__(self, rows: pa.Table) -> None:
        neighbourhoods = rows.select(["node", "members"]).drop_null().sort_by("node")
        batches = rows.select(["home", "nodes", "floors"]).drop_null()
        nodes = flatten_lists(batches["nodes"])
        sort_indices = np.argsort(nodes)
        vectors = b"".join(batch.as_buffer() for batch in rows["vectors"].drop_null())
        self.hubs = neighbourhoods["node"].to_numpy()
        self.nodes = nodes[sort_indices]
        self.vectors = np.frombuffer(vectors, "<f4").reshape(len(nodes), -1)[
            sort_indices
        ]
        self.floors = flatten_lists(batches["floors"])[sort_indices]
        self.homes = batches["home"].to_numpy()[
            get_parent_indices(batches["nodes"])[sort_indices]
        ]

        sizes = np.bincount(get_parent_indices(neighbourhoods["members"]))
        self.slots = np.full((len(sizes), sizes.max()), -1)
        is_filled = np.arange(sizes.max()) < sizes[:, None]
        self.slots[is_filled] = np.searchsorted(
            self.nodes, flatten_lists(neighbourhoods["members"])
        )


def _generate_candidates(
    pages: DataFrame, candidates_per_member: int, degree: int
) -> DataFrame:
    """Return per-block batches of candidates that outscore their node's weakest link (``floor``)."""

    def generate_block_candidates(rows: pa.Table) -> pa.Table:
        block = NeighbourhoodBlock(rows)
        thresholds = np.append(block.floors, np.inf)
        pair_batches = [
            _select_candidate_pairs(
                block.vectors, thresholds, slots, candidates_per_member
            )
            for slots in np.array_split(
                block.slots, len(block.slots) // _NEIGHBOURHOOD_BATCH_SIZE + 1
            )
        ]
        members, neighbours, scores = map(
            np.concatenate, zip(*pair_batches, strict=True)
        )
        top_indices = select_top_links(members, neighbours, scores, degree)
        home_blocks = block.homes[members[top_indices]]
        candidates = (
            block.nodes[members[top_indices]],
            block.nodes[neighbours[top_indices]],
            scores[top_indices],
        )
        return _build_candidate_batches(rows["block"][0], home_blocks, *candidates)

    return pages.groupBy("block").applyInArrow(
        generate_block_candidates, _CANDIDATE_BATCH_SCHEMA
    )


def _select_candidate_pairs(
    vectors: np.ndarray, thresholds: np.ndarray, slots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select each member's top ``k`` candidates within its neighbourhood, plus one at random.

    The extra candidate is sampled from the remaining ones above the member's score threshold, since
    the top candidates are often linked already.
    """
    member_vectors = vectors[slots].astype(np.float64)
    scores = member_vectors @ np.ascontiguousarray(member_vectors.transpose(0, 2, 1))
    width = slots.shape[1]
    scores[:, np.arange(width), np.arange(width)] = -np.inf
    scores += np.where(slots < 0, -np.inf, 0.0)[:, None, :]

    scores = scores.reshape(-1, width)
    members = slots.ravel()
    row = np.arange(len(members))
    member_thresholds = thresholds[members]
    random_priorities = np.random.default_rng(slots[0, 0]).integers(
        1, 256, (width, width), np.uint8
    )
    candidates = []
    for rank in range(k + 1):
        if rank < k:
            column = scores.argmax(axis=1)
        else:
            eligible = (scores > member_thresholds[:, None]).reshape(-1, width, width)
            column = (eligible * random_priorities).argmax(axis=2).ravel()
        selected_scores = scores[row, column]
        accepted = np.flatnonzero(selected_scores > member_thresholds)
        candidates.append(
            (
                members[accepted],
                slots[accepted // width, column[accepted]],
                selected_scores[accepted],
            )
        )
        scores[row, column] = -np.inf
    return tuple(map(np.concatenate, zip(*candidates, strict=True)))


def _update_graph(
    graph: DataFrame, candidates: DataFrame, num_blocks: int, config: Descent
) -> DataFrame:
    """Merge the top candidate links into the graph.

    A popular node receives candidates from every block, so each home block's batches are merged
    with a tree reduction.
    """

    def merge_batches(batches: pa.Table) -> pa.Table:
        nodes, neighbours, scores = _select_top_candidates(batches, config.degree)
        home_blocks = np.full(len(nodes), batches["home"][0].as_py())
        return _build_candidate_batches(
            batches["block"][0], home_blocks, nodes, neighbours, scores
        )

    def update_links(home_nodes: pa.Table, batches: pa.Table) -> pa.Table:
        home_nodes = home_nodes.sort_by("node")
        node_indices = np.searchsorted(
            home_nodes["node"].to_numpy(), flatten_lists(batches["nodes"])
        )
        candidate_links = (
            node_indices,
            flatten_lists(batches["partners"]),
            flatten_lists(batches["scores"]),
        )
        old_links = home_nodes["links"].combine_chunks()
        links, new_neighbours = embeddings.merge_top_links(
            old_links, *candidate_links, config.degree
        )
        base_table = home_nodes.select(["home", "node", "vector"])
        return base_table.append_column("links", links).append_column(
            "newcomers", new_neighbours
        )

    num_source_blocks = num_blocks
    while num_source_blocks > config.fan_in:
        bucketed_df = candidates.withColumn(
            "block", F.expr(f"block div {config.fan_in}")
        )
        candidates = bucketed_df.groupBy("home", "block").applyInArrow(
            merge_batches, _CANDIDATE_BATCH_SCHEMA
        )
        num_source_blocks = math.ceil(num_source_blocks / config.fan_in)
    cogrouped = (
        graph.drop("newcomers").groupBy("home").cogroup(candidates.groupBy("home"))
    )
    return cogrouped.applyInArrow(update_links, _GRAPH_SCHEMA)


def _build_candidate_batches(
    block_id: pa.Scalar,
    home_blocks: np.ndarray,
    nodes: np.ndarray,
    neighbours: np.ndarray,
    scores: np.ndarray,
) -> pa.Table:
    sort_indices = np.argsort(home_blocks, kind="stable")
    unique_homes, batch_indices = np.unique(
        home_blocks[sort_indices], return_inverse=True
    )
    list_columns = {
        name: embeddings.to_list_array(
            batch_indices, len(unique_homes), pa.array(values[sort_indices])
        )
        for name, values in (
            ("nodes", nodes),
            ("partners", neighbours),
            ("scores", scores),
        )
    }
    return pa.table(
        {
            "block": pa.repeat(block_id, len(unique_homes)),
            "home": unique_homes,
            **list_columns,
        }
    )


def _select_top_candidates(
    batches: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node, neighbour and score of each node's top ``k`` candidates, sorted by node."""
    nodes, neighbours, scores = (
        flatten_lists(batches[name]) for name in ("nodes", "partners", "scores")
    )
    top_indices = select_top_links(
        np.unique(nodes, return_inverse=True)[1], neighbours, scores, k
    )
    return nodes[top_indices], neighbours[top_indices], scores[top_indices]
