"""Test the pipeline end to end on a corpus with low-quality, duplicate and contaminated texts."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import junk, prose, write_corpus


def test_pipeline_applies_all_stages_in_sequence(spark, tmp_path):
    rng = random.Random(10)
    question = prose(rng, 30)
    clean = [
        (n, prose(rng, 300), "kana", "books" if n < 40 else "web") for n in range(200)
    ]
    low_quality = [(n, junk(rng, 90), "kana", "books") for n in range(200, 260)]
    duplicates = [
        (300 + n, text.replace(" ", "\n"), *rest) for n, text, *rest in clean[:10]
    ]
    contaminated = [
        (n, f"{prose(rng, 200)} {question}", "kana", "books") for n in range(400, 410)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=clean + low_quality + duplicates + contaminated,
        labels=[(doc_id, int(doc_id < 200)) for doc_id in range(260)],
        benchmark=[("question", question)],
    )

    rows = corpus_pipeline.run(spark, data_dir).collect()

    assert Counter(row[:4] for row in rows) <= Counter(clean)
    source_counts = Counter(row.source for row in rows)
    assert source_counts["books"] == 40
    assert abs(source_counts["web"] - 80) <= 8
    shard_bytes = Counter()
    for row in rows:
        shard_bytes[row.shard] += len(row.text.encode())
    assert len(shard_bytes) > 1
    assert max(shard_bytes.values()) <= rows[0].max_bytes
