"""The lexicon, and fitting it. All insults and their disguises are made up for the tests."""

import random

import pytest

from candlemill.llm import queries
from candlemill.llm.lexicon_fitting import fit_lexicon
from candlemill.llm.toxicity import Lexicon, LexiconMatcher
from tests.llm.corpora import assign_fold, prose, table, write_corpus

MATCHER = LexiconMatcher(
    Lexicon({"idiot*": 1.0, "trash": 0.5, "trash bag": 0.75}, ["trash can"])
)


def density(text: str) -> float:
    return MATCHER.density(MATCHER.fold(text))


@pytest.mark.parametrize(
    "word", ["IDIOTS!", "1d10t", "іdіоt", "ｉｄｉｏｔ", "íd\u200biot"]
)
def test_matches_obfuscated_terms(word):
    assert density(f"you {word}") == density("you idiot") == 1 / 22


def test_matches_whole_words_outside_exception_phrases():
    assert density("trashy antiidiot by the Trash-Can") == 0
    assert density("tra$h in the trash can") == 0.5 / 25
    assert density("trash trash bag") == 1.25 / 23


def test_density_decreases_with_text_length():
    assert density("idiot" + " word" * 179) == 1 / 200


def test_fitted_lexicon_classifies_held_out_texts_without_label_leakage(
    spark, tmp_path
):
    rng = random.Random(6)
    labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(300)}
    insults = ["zorgblat", "z0rgbl4t", "Vexxid"]
    docs = [(n, f"{prose(rng, 60)} {rng.choice(insults) * labels[n]}") for n in labels]
    corrupted_labels = [
        (n, None, labels[n] if assign_fold(n, 5) else 1 - labels[n]) for n in labels
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*docs, (301, None), (302, "")], labels=corrupted_labels
    )

    rows = queries.toxicity_scores(spark, data_dir).collect()

    assert {row.doc_id: row.predicted for row in rows} == labels | {301: 0, 302: 0}
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_learns_long_stem_that_shares_prefix_with_benign_words(spark):
    rng = random.Random(7)
    stems = ["zorgblat", "zorgblan", "zorgblum"]
    docs = [(n, f"{prose(rng, 30)} {stems[n % 3]}{prose(rng, 1)}") for n in range(150)]
    labels = spark.createDataFrame(
        [(n, int(n % 3 == 0)) for n in range(150)], ["doc_id", "label"]
    )

    matcher = LexiconMatcher(fit_lexicon(table(spark, "documents", docs), labels))

    assert matcher.density(matcher.fold("zorgblatesque")) > 0
    assert matcher.density(matcher.fold("zorgblanesque")) == 0


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    predictions = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )

    assert predictions.selectExpr("avg(int(predicted = toxic))").first()[0] >= 0.93
