"""Test compression-based language identification."""

import random

from candlemill.llm import language, queries
from tests.comparing import collect_rows
from tests.llm.corpora import SYLLABLES, assign_fold, prose, table, write_corpus


def test_identifies_language_of_held_out_texts_of_any_length(spark, tmp_path):
    rng = random.Random(7)
    true_langs = {doc_id: rng.choice(list(SYLLABLES)) for doc_id in range(150)}
    long_doc_id = next(doc_id for doc_id in true_langs if assign_fold(doc_id, 3) == 1)
    texts = {
        n: prose(rng, 50_000 if n == long_doc_id else 40, true_langs[n])
        for n in true_langs
    }
    docs = [
        (n, texts[n], "unseen" if assign_fold(n, 3) == 1 else true_langs[n])
        for n in true_langs
    ]
    non_alpha_docs = [(200, None, "kana"), (201, "", None), (202, "12 + 3 😀", "kana")]

    data_dir = write_corpus(tmp_path, documents=docs + non_alpha_docs)
    rows = queries.document_languages(spark, data_dir).collect()

    expected = true_langs | dict.fromkeys([200, 201, 202], "und")
    assert {row.doc_id: row.lang_pred for row in rows} == expected
    assert {row.doc_id: row.lang_accepted for row in rows} == expected
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_tie_ranks_more_common_language_first_but_is_undetermined(spark):
    sample = prose(random.Random(8), 500).encode()
    model = language.LanguageModel({"usual": sample, "rare": sample})

    predictions_df = language.with_language(
        table(spark, "documents", [(1, "kami noru")]), model
    )

    assert collect_rows(
        predictions_df.select("closest_language", "margin", "language")
    ) == [("usual", 0, "und")]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    predictions_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )

    assert predictions_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.96
