"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds an FM-index over each shard's words. The
benchmark's n-grams are looked up in that index, and overlapping matches are merged into spans to
remove. The corpus is never shuffled.

A word is a run of digits, ASCII letters (case-insensitive) and non-ASCII characters.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import pack_row, unpack_row, with_struct_fields
from candlemill.llm.fm_index import FmIndex
from candlemill.llm.texts import decode_utf8, map_text_chunks
from candlemill.sources.stored import IterationCheckpoint

_SPANS = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)
_CONTAMINATION_SCHEMA = (
    f"struct<n_words: bigint, item_ids: array<string>, spans: {_SPANS}>"
)

_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(range(128, 256))
_LOWERCASE_WORD_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0 for byte in range(256)
).lower()

# The document separator symbol, which never appears in an n-gram. Word symbols start after it.
_BOUNDARY_ID = 1
_FIRST_WORD_ID = 2


@dataclass(frozen=True)
class MatchConfig:
    """The n-gram size, and limits on how much text a task indexes or searches for at once.

    A benchmark larger than ``benchmark_bytes`` is searched block by block, with the same result.
    """

    window_words: int = 10
    shard_bytes: int = 2**20
    benchmark_bytes: int = 4 * 2**20


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add columns describing how each row's full ``text`` overlaps ``benchmark(item_id, text)``.

    An n-gram is any ``window_words`` consecutive words of an item. A shorter item counts as a
    single n-gram, and an item without words has none. The new columns are:

    - ``n_words`` and ``n_hit``: the word count, and the number of words inside any n-gram match;
    - ``item_ids``: the distinct ids of the items with a matching n-gram, as sorted strings;
    - ``spans``: the runs of matched words, as end-exclusive code point and word offsets.

    Null text has no words. An item with a null id still matches but is not listed. Duplicate rows
    are preserved.
    """
    result_cols = ("n_words", "n_hit", "item_ids", "spans")
    return unpack_row(_find_contamination(docs, benchmark, config), *result_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows with no benchmark n-gram match, unchanged. Null and empty texts are kept."""
    return unpack_row(_find_contamination(docs, benchmark, config).filter("n_hit = 0"))


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the ``spans`` found by ``with_contamination`` from a text. Nulls are preserved."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], F.length(text).cast("bigint"))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substr(text, start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(segments, ""))


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the packed documents with their matches, using one pass per benchmark block."""
    text = F.col("row.text")
    indexes = _iter_benchmark_indexes(benchmark, config)
    matches = with_struct_fields(
        pack_row(docs), _match_ngrams(text, next(indexes), config)
    )
    checkpoint = IterationCheckpoint(docs.sparkSession)
    for index in indexes:
        combined = checkpoint.replace(matches).withColumn(
            "more", _match_ngrams(text, index, config)
        )
        matches = combined.select(
            "row",
            "n_words",
            F.array_sort(F.array_union("item_ids", "more.item_ids")).alias("item_ids"),
            _merged(F.concat("spans", "more.spans")).alias("spans"),
        )
    n_hit_expr = (
        "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word)"
    )
    return matches.withColumn("n_hit", F.expr(n_hit_expr))


def _merged(spans: Column) -> Column:
    """Merge spans whose word ranges overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last
        for bound in ("end", "end_word"):
            extended = extended.withField(bound, F.greatest(last[bound], span[bound]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        should_merge = span["first_word"] <= last["end_word"]
        return F.when(should_merge, merged).otherwise(F.array_append(acc, span))

    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS), merge_span)


class _TokenizedTexts:
    """A batch of texts split into words and dictionary-encoded with its own vocabulary."""

    def __init__(self, texts: list[bytes]) -> None:
        normalized = b"\0".join([b"", *texts, b""]).translate(_LOWERCASE_WORD_TABLE)
        in_word = np.frombuffer(normalized, np.uint8) != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = np.cumsum([0, *[len(text) + 1 for text in texts]])
        self.first_words = np.searchsorted(self.starts, self.text_starts)

        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(normalized.translate(None, b"\0")),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()


class _NgramIndex:
    """An inverted index from distinct n-grams to the benchmark items that contain them."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], size: int
    ) -> None:
        tokens = _TokenizedTexts(texts)
        item_idx = np.repeat(np.arange(len(texts)), np.diff(tokens.first_words))
        positions = np.arange(len(item_idx))
        words_left = tokens.first_words[item_idx + 1] - positions
        starts = np.flatnonzero(
            (words_left >= size) | (positions == tokens.first_words[item_idx])
        )

        # Short n-grams are zero-padded, so token ids start at 1 here.
        token_ids = np.pad(tokens.numbers + 1, (0, size))
        ngrams = np.lib.stride_tricks.sliding_window_view(token_ids, size)[starts]
        ngrams[np.arange(size) >= words_left[starts, None]] = 0
        self._phrases, ngram_ids = np.unique(ngrams, axis=0, return_inverse=True)

        sort_order = np.argsort(ngram_ids.ravel(), kind="stable")
        self._holders = item_idx[starts[sort_order]]
        self._first_holder = np.concatenate(
            [[0], np.cumsum(np.bincount(ngram_ids.ravel()))]
        )
        self._vocabulary = tokens.vocabulary
        self._item_ids = item_ids

    def in_symbols_of(self, shard: _TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and shard symbols of the n-grams whose words all occur in the shard."""
        token_ids = (
            pc.index_in(shard.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        symbol_map = np.full(len(self._vocabulary) + 1, -1, np.int32)
        symbol_map[token_ids + 1] = np.arange(len(token_ids)) + _FIRST_WORD_ID
        symbol_map[0] = 0
        ngrams = symbol_map[self._phrases]
        candidate_ids = np.flatnonzero((ngrams >= 0).all(axis=1))
        return candidate_ids, ngrams[candidate_ids]

    def item_ids(self, ngram_ids: np.ndarray) -> list[str]:
        """Return the sorted ids of the items that contain any of the given n-grams."""
        item_indices = set()
        for ngram_id in np.unique(ngram_ids):
            start, stop = self._first_holder[ngram_id : ngram_id + 2]
            item_indices.update(self._holders[start:stop].tolist())
        return sorted({self._item_ids[item_idx] for item_idx in item_indices} - {None})


def _iter_benchmark_indexes(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[_NgramIndex]:
    """Index the benchmark in one or more blocks, each small enough to send to every task."""
    text = F.col("text").cast("binary")
    items = (
        benchmark.select(F.col("item_id").cast("string"), text)
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / config.benchmark_bytes)
    for block in range(num_blocks):
        rows = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).collect()
        ids = [row.item_id for row in rows]
        texts = [bytes(row.text) for row in rows]
        yield _NgramIndex(ids, texts, config.window_words)


def _match_ngrams(
    text: Column, ngram_index: _NgramIndex, config: MatchConfig
) -> Column:
    def make_matcher() -> Callable[[list[bytes]], list[tuple]]:
        return lambda shard: _search_shard(shard, ngram_index)

    return map_text_chunks(
        text, make_matcher, _CONTAMINATION_SCHEMA, config.shard_bytes
    )


def _search_shard(texts: list[bytes], ngram_index: _NgramIndex) -> list[tuple]:
    tokens = _TokenizedTexts(texts)
    fm_index = FmIndex(
        np.insert(tokens.numbers + _FIRST_WORD_ID, tokens.first_words[1:], _BOUNDARY_ID)
    )
    ngram_ids, patterns = ngram_index.in_symbols_of(tokens)
    pattern_idx, positions = fm_index.occurrences(patterns)
    sort_order = np.argsort(positions)
    pattern_idx = pattern_idx[sort_order]
    positions = positions[sort_order]
    lengths = np.count_nonzero(patterns, axis=1)

    doc_offsets = tokens.first_words + np.arange(len(texts) + 1)
    hit_offsets = np.searchsorted(positions, doc_offsets)
    results = [(count, [], []) for count in np.diff(tokens.first_words).tolist()]
    for doc in np.flatnonzero(np.diff(hit_offsets)):
        hits = slice(hit_offsets[doc], hit_offsets[doc + 1])
        starts, ends = _merge_intervals(
            positions[hits] - doc_offsets[doc], lengths[pattern_idx[hits]]
        )
        offset = tokens.first_words[doc]
        bounds = np.column_stack(
            [tokens.starts[offset + starts], tokens.ends[offset + ends - 1]]
        )
        bounds = _to_char_offsets(texts[doc], bounds.ravel() - tokens.text_starts[doc])
        spans = np.column_stack([bounds.reshape(-1, 2), starts, ends]).tolist()
        item_ids = ngram_index.item_ids(ngram_ids[pattern_idx[hits]])
        results[doc] = (results[doc][0], item_ids, list(map(tuple, spans)))
    return results


def _merge_intervals(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted intervals that overlap or are adjacent, and return their starts and ends."""
    max_ends = np.maximum.accumulate(starts + lengths)
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def _to_char_offsets(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Convert ascending byte offsets to character offsets."""
    byte_ranges = zip([0, *offsets[:-1]], offsets, strict=True)
    return np.cumsum([len(decode_utf8(text[start:end])) for start, end in byte_ranges])
