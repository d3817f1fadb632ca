"""Apply Python functions to full texts in Arrow batches, in chunks of bounded byte size."""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2 * 2**20

_SPACE = ord(" ")
_UNSEEN = 0
_DROPPED = sys.maxunicode + 1


def map_text_chunks(
    text: Column,
    func_factory: Callable[[], Callable[[list[bytes]], Sequence]],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a function to lists of full UTF-8 texts, producing one result per text.

    ``func_factory`` is called once per task to create the function. Nulls are treated as empty.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for chunk in bounded_slices(
                pc.binary_length(batch).to_numpy(), chunk_bytes
            ):
                yield pa.array(func(batch[chunk].to_pylist()), arrow_type)

    return process_batches(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


def map_texts(
    text: Column, func_factory: Callable[[], Callable[[str], object]], result_type: str
) -> Column:
    """Map texts with a function built once per task by ``func_factory``. Nulls count as empty."""

    def make_chunk_func() -> Callable[[list[bytes]], list]:
        func = func_factory()
        return lambda texts: [func(decode_utf8(text)) for text in texts]

    return map_text_chunks(text, make_chunk_func, result_type)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop


def decode_utf8(text: bytes) -> str:
    """Decode UTF-8, substituting the replacement character for invalid bytes."""
    return text.decode("utf-8", "replace")


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class CharacterMap:
    """Translates text with a rule that maps each character to a character, a space or ``""``.

    The rule's result is cached per distinct character, so translation costs only a table lookup.
    """

    def __init__(self, rule: Callable[[str], str]) -> None:
        self._rule = rule
        self._table = np.zeros(sys.maxunicode + 1, np.uint32)

    def words(self, text: str) -> str:
        """Translate the text and return its words separated by single spaces."""
        source = code_points(text)
        mapped = self._table.take(source)
        if not mapped.all():
            for code_point in np.unique(source[mapped == _UNSEEN]).tolist():
                replacement = self._rule(chr(code_point))
                self._table[code_point] = ord(replacement) if replacement else _DROPPED
            mapped = self._table.take(source)
        mapped = mapped[mapped != _DROPPED]
        keep_mask = mapped != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        return mapped[keep_mask].tobytes().decode("utf-32-le").rstrip(" ")
