"""Tests for SimHash fingerprints and near-duplicate groups against reference implementations."""

import random
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from itertools import combinations

import pytest
import xxhash

from candlemill.llm import queries, simhash
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, prose, table, write_corpus


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowercased)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    majority_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return sum(1 << bit for bit in majority_bits)


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_documents_are_assigned_min_id_of_their_group(spark, tmp_path):
    rng = random.Random(3)
    originals = [prose(rng, 600) for _ in range(15)]
    edited = [
        f"{text} {prose(rng, extra_words)}"
        for text in originals
        for extra_words in (1, 2, 9)
    ]
    edge_cases = [
        None,
        "",
        "\x0b",
        "One",
        "one  TWO",
        "É\xa0é x\x1fy z",
        "a b c d",
        prose(rng, 70_000),
    ]
    texts = [*originals, *edited, *edge_cases, *[originals[0].upper()] * 30]
    rng.shuffle(texts)

    result = queries.near_duplicates(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )

    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    group_ids = brute_force_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    assert any(
        fingerprints[doc_id] != fingerprints[group_id]
        for doc_id, group_id in group_ids.items()
    )
    assert_same_rows(
        collect_rows(result),
        [(n, f"{fingerprints[n]:016x}", group_ids[n]) for n in fingerprints],
    )


@pytest.mark.parametrize(("distance", "tile_rows"), [(2, 512), (2, 8), (3, 40)])
def test_links_preserve_connectivity_in_dense_clusters_and_chains(
    spark, distance, tile_rows
):
    rng = random.Random(4)
    random_walk = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        random_walk.append(
            rng.choice([random_walk[0], rng.choice(random_walk)]) ^ flip_mask
        )
    fingerprints = {bits - 2**63: bits for bits in random_walk}
    fingerprints_df = spark.createDataFrame(
        [(signed,) for signed in fingerprints], "fingerprint bigint"
    )

    config = simhash.SimHashConfig(max_distance=distance, tile_rows=tile_rows)
    links = collect_rows(simhash.fingerprint_links(fingerprints_df, config))

    expected = brute_force_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert brute_force_components(fingerprints, links) == expected


def test_skewed_bucket_is_split_without_losing_pairs(spark):
    rng = random.Random(5)
    # These bits span two bit blocks, so all fingerprints share the bucket keyed on the other two.
    free_bits = [bit for bit in range(64) if bit % 4 < 2]
    fingerprints = {
        sum(1 << bit for bit in rng.sample(free_bits, 5)) for _ in range(2_000)
    }
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint bigint"
    )

    tiles = collect_rows(
        simhash.comparison_tiles(fingerprints_df, simhash.SimHashConfig(tile_rows=8))
    )

    candidate_pairs = {
        pair for (members,) in tiles for pair in combinations(sorted(members), 2)
    }
    assert candidate_pairs >= set(
        find_near_duplicate_pairs({bits: bits for bits in sorted(fingerprints)}, 2)
    )
    # Tiling the bucket without splitting it would replicate each fingerprint 250 times.
    assert sum(len(members) for (members,) in tiles) < 40 * len(fingerprints)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = table(
        spark, "documents", [*EDGE_CASE_DOCUMENTS, (None, "TARU mino kase howa")]
    )

    deduplicated = simhash.drop_near_duplicates(docs)

    assert_same_rows(
        collect_rows(deduplicated),
        [EDGE_CASE_DOCUMENTS[index] for index in (0, 3, 4, 5, 7, 8)],
    )


def test_texts_are_shuffled_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = queries.read_table(
        session, write_corpus(tmp_path, documents=EDGE_CASE_DOCUMENTS), "documents"
    )

    with redirect_stdout(StringIO()) as plan:
        simhash.drop_near_duplicates(docs).explain("formatted")

    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    assert (
        len(
            [
                columns
                for columns in exchange_inputs
                if re.search("row#|valueSet#|lang#", columns)
            ]
        )
        == 1
    )
