"""Test the quality classifier and its training data sampling."""

import random

from candlemill.llm import quality, queries
from candlemill.llm.sampling import NO_EXAMPLES, Examples, SampleLimit, sample_by_label
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import assign_fold, junk, prose, table, write_corpus


def test_rejects_low_quality_held_out_docs_regardless_of_label(spark, tmp_path):
    rng = random.Random(9)
    true_labels = {doc_id: int(doc_id % 4 > 0) for doc_id in range(400)}
    docs = [
        (n, (prose if true_labels[n] else junk)(rng, rng.randint(30, 90)))
        for n in true_labels
    ]
    noisy_labels = [
        (n, true_labels[n] if assign_fold(n, 5) else 1 - true_labels[n])
        for n in true_labels
    ]
    junk_with_clean_prefix = f"{prose(rng, 2_000)} {junk(rng, 90_000)}"
    docs += [(400, None), (401, " "), (402, junk_with_clean_prefix)]

    data_dir = write_corpus(tmp_path, documents=docs, labels=noisy_labels)
    rows = queries.quality_scores(spark, data_dir).collect()

    assert {row.doc_id: row.predicted for row in rows} == true_labels | {
        400: 0,
        401: 0,
        402: 0,
    }
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_single_class_model_scores_nonempty_text_with_smoothed_prior(spark):
    model = quality.train(NO_EXAMPLES, Examples(["kami noru"], population=2))

    scored_df = quality.with_quality(
        table(spark, "documents", [(1, "anything"), (2, "")]), model
    )

    assert_same_rows(
        collect_rows(scored_df.select("doc_id", "score")), [(1, 0.75), (2, 0.0)]
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    texts = [(n, f"{n:04d}" * (25 if n % 10 == 0 else 1)) for n in range(1000)]
    docs = table(spark, "documents", texts)
    labels = docs.selectExpr("doc_id", "if(doc_id % 10 = 0, 'long', 'short') AS label")
    limit = SampleLimit(texts=40, text_bytes=2_000)

    sample = sample_by_label(docs, labels, limit)

    sizes = {
        label: (len(examples.texts), examples.population)
        for label, examples in sample.items()
    }
    assert sizes == {"long": (10, 100), "short": (20, 900)}
    assert sample_by_label(docs.repartition(7), labels.union(labels), limit) == sample


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    predictions_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )

    assert predictions_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.95
