"""Queries that run the corpus operators with default settings on the tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, each
as ``<table>.parquet``. The classifiers hold out some documents for evaluation.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import (
    decontamination,
    graph_search,
    language,
    lexicon_fitting,
    mixing,
    neighbour_graph,
    quality,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from candlemill.sources import folders

NEIGHBOURS = 20
QUERY_STEP = 20

BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")

# DuckDB SQL equivalent of ``benchmark_overlap``. It expects views named after the tables.
BENCHMARK_OVERLAP_SQL = (
    files(__package__).joinpath("sql/benchmark_overlap.sql").read_text("utf-8")
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read the ``quality`` or ``toxic`` column as ``label``, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_label_is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product for each one whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STEP == 0)
    queries = queries.selectExpr("vec_id AS query_id", "embedding")
    graph = neighbour_graph.build_graph(vectors)
    return graph_search.nearest_neighbours(graph, queries, NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's mix schedule, weighting sources by the square root of their size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.with_mix_schedule(docs, mixing.tempered_weights(docs))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and shard."""
    return sharding.with_shard(_read_texts(spark, data_dir)).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: matched word count, items and word spans."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination_df = decontamination.with_contamination(
        _read_texts(spark, data_dir), benchmark
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _format_structs(F.col("spans"), "first_word", "end_word").alias("word_spans"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Locate secrets in each document. If ``ledger_dir`` is set, later runs scan only new texts.

    The counts and ``base_sha256`` cover the three generic secret kinds; ``spans`` covers all kinds.
    """
    ledger = secret_scan.BlobLedger(
        spark, ledger_dir or f"{folders.scratch_folder(spark)}/ledger"
    )
    report = secret_scan.scan_secrets(_read_texts(spark, data_dir), ledger)
    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return report.select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(
            _format_structs(filter_findings(*generic_kinds), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        _format_structs(F.col("findings"), "kind", "start", "end").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, by a direct rule match or as another page's alias."""
    pages = read_table(spark, data_dir, "pages")
    rules = url_filter.create_rule_table(spark, block=BLOCKED_URLS, allow=ALLOWED_URLS)
    links = url_filter.extract_alias_links(pages)
    return url_filter.with_url_verdict(
        pages.select("page_id", "url"), rules, links
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted to the training labels."""
    docs = _read_texts(spark, data_dir)
    lexicon = lexicon_fitting.fit_lexicon(
        docs, read_training_labels(spark, data_dir, "toxic")
    )
    scored_df = toxicity.with_toxicity(docs, lexicon)
    return scored_df.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on two thirds of the documents.

    ``score`` is the margin over the runner-up; ``lang_accepted`` is ``und`` if it is too small.
    """
    held_out = _in_fold(1, folds=3)
    labels = read_table(spark, data_dir, "documents").filter(~held_out)
    docs = _read_texts(spark, data_dir)
    model = language.fit_languages(docs, labels.selectExpr("doc_id", "lang AS label"))
    return language.with_language(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("closest_language").alias("lang_pred"),
        F.col("margin").alias("score"),
        F.col("language").alias("lang_accepted"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, using fitted subword embeddings."""
    docs = _read_texts(spark, data_dir)
    model = quality.fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    scored_df = quality.with_quality(docs, model)
    return scored_df.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", "predicted"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _label_is_held_out() -> Column:
    return _in_fold(0, folds=5)


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format a struct array as a comma-separated string, joining the given fields with colons."""
    formatted = F.transform(
        structs, lambda item: F.concat_ws(":", *[item[name] for name in fields])
    )
    return F.array_join(formatted, ",")
