"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last pass their input columns through unchanged, including any extra columns. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from candlemill.llm import decontamination, mixing, quality, sharding, simhash
from candlemill.llm.queries import read_table, read_training_labels
from candlemill.sources.stored import IterationCheckpoint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects.

    Null and empty texts are always dropped. If no document is labelled, all other texts are kept.
    Duplicate rows and rows with nulls in other columns are scored on their full text as usual.
    """
    model = quality.fit_quality(
        read_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "quality"),
    )
    return quality.filter_by_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash over 3-word shingles, with Hamming distance at most 2.

    Each connected component keeps the document with the smallest ID, nulls last. Identical rows
    count as duplicates, and all null and empty texts are duplicates of each other.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, max_distance=2)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null or empty text, duplicate rows and nulls in other columns do not cause a row to be dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, weighted by the square roots of their sizes, until one is exhausted.

    Remaining rows from larger sources are dropped. A null source is treated as its own source, and
    every row counts as a document regardless of its ID and text.
    """
    return mixing.mixed(docs, mixing.tempered_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to a size-bounded shard and repartition by shard.

    No rows are dropped, and the added columns overwrite existing columns of the same name. See
    ``sharding.with_shard`` for those columns and the handling of very long texts and duplicate or
    null IDs.
    """
    return sharding.repartition_by_shard(sharding.with_shard(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint(spark)
    for _, stage in STAGES:
        docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs
