"""Test stratified sampling of classifier training data."""

from candlemill.llm.sampling import SampleLimit, sample_by_label
from tests.llm.corpora import table


def sample_by_language(docs, limit: SampleLimit) -> dict:
    return sample_by_label(docs, docs.selectExpr("doc_id", "lang AS label"), limit)


def test_splits_count_and_byte_limits_across_labels_regardless_of_partitioning(spark):
    rows = [(n, f"{n:010}", "short") for n in range(900)]
    rows += [(n, f"{n:050}", "long") for n in range(900, 1000)]
    docs = table(spark, "documents", rows * 2)
    limit = SampleLimit(texts=60, text_bytes=1_000)

    sample = sample_by_language(docs, limit)

    sizes = {
        label: (len(examples.texts), examples.population)
        for label, examples in sample.items()
    }
    assert sizes == {"long": (10, 100), "short": (30, 900)}
    assert sample_by_language(docs.repartition(7), limit) == sample


def test_excludes_labels_without_valid_text(spark):
    invalid_rows = [(1, None, "null"), (2, "", "empty"), (3, "x" * 999, "huge")]
    limit = SampleLimit(texts=8, text_bytes=1_000)

    assert sample_by_language(table(spark, "documents", invalid_rows), limit) == {}
    assert list(
        sample_by_language(
            table(spark, "documents", [*invalid_rows, (4, "x", "ok")]), limit
        )
    ) == ["ok"]
