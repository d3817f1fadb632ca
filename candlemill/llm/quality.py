"""A text quality classifier based on learned subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017): words,
word bigrams and character n-grams are hashed into an embedding table, a text is represented by its
mean embedding, and a softmax layer maps that mean to the probabilities of poor and good quality.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import with_struct_fields
from candlemill.llm.sampling import NO_EXAMPLES, Examples, SampleLimit, sample_by_label
from candlemill.llm.texts import code_points, map_texts

MIN_SCORE = 0.3

_BUCKET_BITS = 18
_LONGEST_NGRAM = 4
_CHUNK_CHARS = 2**18

# Odd multipliers for hashing: the 32-bit FNV prime, and 2**32 divided by the golden ratio.
_ROLLING_HASH_PRIME = np.uint32(16_777_619)
_BUCKET_HASH_MULTIPLIER = np.uint32(2_654_435_769)

_FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """The embedding size, number of SGD updates, initial learning rate and random seed."""

    dimensions: int = 16
    updates: int = 6_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and a softmax layer over poor (0) and good (1)."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good. Null and blank texts score 0."""
        # The output layer is linear, so tasks need only each bucket's logit, not its embedding.
        bucket_logits = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        intercept = float(self.bias[1] - self.bias[0])

        def score_text(text: str) -> float:
            logit_sum = total_weight = 0.0
            for buckets, weight in _extract_features(text):
                logit_sum += weight * bucket_logits.take(buckets).sum(dtype=np.float64)
                total_weight += weight * len(buckets)
            return (
                0.5 + 0.5 * float(np.tanh((logit_sum / total_weight + intercept) / 2))
                if total_weight
                else 0.0
            )

        def get_scorer() -> Callable[[str], float]:
            return score_text

        return map_texts(text, get_scorer, "double")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(texts=4_000, text_bytes=12 * 2**20),
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model on ``docs(doc_id, text)`` and ``labels(doc_id, label)``, sampled up to ``limit``.

    Labels are 1 for good and 0 for poor; other values are ignored. If either class has no texts,
    training is skipped and every non-blank text scores the smoothed fraction of good labels.
    """
    valid_labels_df = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    sample = sample_by_label(docs, valid_labels_df, limit)
    return train(sample.get(0, NO_EXAMPLES), sample.get(1, NO_EXAMPLES), config)


def train(
    negatives: Examples, positives: Examples, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on in-memory examples of poor (negative) and good (positive) texts."""
    classes = (negatives, positives)
    bags = [
        [_build_feature_bag(text) for text in examples.texts if text.strip()]
        for examples in classes
    ]
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**_BUCKET_BITS, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
    output = output.astype(np.float32)
    if all(bags):
        _run_sgd(embeddings, output, bags, config, rng)
    # SGD samples both classes equally often, so the class priors are applied through the bias.
    return QualityModel(
        embeddings, output, np.log([examples.population + 1.0 for examples in classes])
    )


def with_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``min_score``, else 0.

    Only ``text`` is read, without truncation. Null and empty texts score 0. Duplicate rows are kept.
    """
    scored_df = with_struct_fields(
        docs, F.struct(model.score(F.col("text")).alias("score"))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return rows scoring at least ``min_score``, unchanged. Null and empty texts are dropped."""
    return docs.filter(model.score(F.col("text")) >= min_score)


def _run_sgd(
    embeddings: np.ndarray,
    output: np.ndarray,
    bags: list[list[_FeatureBag]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Run stochastic gradient descent on the cross-entropy loss, in place, one text at a time."""
    for step in range(config.updates):
        label = step % 2
        buckets, weights = bags[label][rng.integers(len(bags[label]))]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        error *= config.learning_rate * (1 - step / config.updates)
        # Averaging shrinks a long text's gradient, so rescale to move every text's mean equally far.
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), output @ error
        )
        output -= np.outer(hidden, error)


def _build_feature_bag(text: str) -> _FeatureBag:
    """Return a text's distinct hash buckets and the normalized feature weight of each."""
    bucket_groups, weights = zip(*_extract_features(text), strict=True)
    buckets, bucket_indices = np.unique(
        np.concatenate(bucket_groups), return_inverse=True
    )
    bucket_weights = np.bincount(
        bucket_indices, np.repeat(weights, list(map(len, bucket_groups)))
    )
    return buckets, (bucket_weights / bucket_weights.sum()).astype(np.float32)


def _extract_features(text: str) -> Iterator[tuple[np.ndarray, float]]:
    """Yield the hash buckets and weight of each feature type, in chunks to bound memory use.

    All feature types have the same total weight, so that the more numerous character n-grams do not
    dominate the words and word bigrams.
    """
    for offset in range(0, len(text), _CHUNK_CHARS):
        chunk = " ".join(text[offset : offset + _CHUNK_CHARS].split())
        if not chunk:
            continue
        word_hashes = np.fromiter(map(zlib.crc32, chunk.encode().split()), np.uint32)
        # A bigram's hash is the difference of its word hashes, so all repeated-word bigrams collide.
        feature_hashes = [word_hashes, np.diff(word_hashes, append=np.uint32(0))]
        char_codes = ngrams = code_points(f" {chunk} ")
        for length in range(2, _LONGEST_NGRAM + 1):
            ngrams = ngrams[:-1] * _ROLLING_HASH_PRIME + char_codes[length - 1 :]
            feature_hashes.append(ngrams)
        for hashes in filter(len, feature_hashes):
            yield hashes * _BUCKET_HASH_MULTIPLIER >> np.uint32(32 - _BUCKET_BITS), len(
                word_hashes
            ) / len(hashes)
