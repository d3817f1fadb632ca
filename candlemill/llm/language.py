"""Compression-based language identification.

Sample text from each language serves as a raw-content Zstandard dictionary. A text is compressed
with each dictionary and assigned the language that gives the smallest output. The approach is based
on Benedetto, Caglioti and Loreto, "Language Trees and Zipping" (2002).
"""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import with_struct_fields
from candlemill.llm.sampling import SampleLimit, sample_by_label
from candlemill.llm.texts import CharacterMap, map_texts

UNDETERMINED = "und"
MIN_MARGIN = 0.05
DICTIONARY_BYTES = 64 * 2**10

# Compress in chunks, since a long text would otherwise soon act as its own dictionary.
_COMPRESSION_CHUNK_BYTES = 512

_PREDICTION_SCHEMA = (
    "struct<closest_language: string, margin: double, language: string>"
)


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, ordered from most to least common."""

    dictionaries: dict[str, bytes]

    def verdict(self, text: Column, min_margin: float = MIN_MARGIN) -> Column:
        """Return the prediction as a struct of the three columns described in ``with_language``."""

        def make_predictor() -> Callable[[str], tuple[str, float, str]]:
            normalizer = CharacterMap(_normalize_character)
            compressors = {
                lang: _build_compressor(sample)
                for lang, sample in self.dictionaries.items()
            }

            def predict(text: str) -> tuple[str, float, str]:
                if not compressors or not any(map(str.isalpha, text)):
                    return UNDETERMINED, 0.0, UNDETERMINED
                data = normalizer.words(text).encode()
                sizes = {
                    lang: _compressed_size(data, compressor)
                    for lang, compressor in compressors.items()
                }
                closest, *runners_up = sorted(sizes, key=sizes.get)
                margin = (
                    1 - sizes[closest] / sizes[runners_up[0]] if runners_up else 1.0
                )
                return (
                    closest,
                    margin,
                    closest if margin >= min_margin else UNDETERMINED,
                )

            return predict

        return map_texts(text, make_predictor, _PREDICTION_SCHEMA)


def fit_languages(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(texts=4_000, text_bytes=16 * 2**20),
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> LanguageModel:
    """Build a dictionary per language from a sample of ``docs(doc_id, text)`` capped at ``limit``.

    ``labels(doc_id, label)`` gives each document's language. Languages whose texts contain no
    letters are skipped.
    """
    string_labels = labels.select("doc_id", F.col("label").cast("string"))
    examples = sample_by_label(docs, string_labels, limit)
    dictionaries = {
        lang: _build_dictionary(examples[lang].texts, dictionary_bytes)
        for lang in sorted(examples, key=lambda lang: -examples[lang].population)
    }
    return LanguageModel(
        {lang: sample for lang, sample in dictionaries.items() if sample}
    )


def with_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add the predicted language of each row's full ``text``. Duplicate rows are preserved.

    ``closest_language`` compresses the text best, with ties going to the more common language.
    ``margin`` is the fraction of bytes saved over the runner-up, or 1 if there is none.
    ``language`` is the closest language, or ``und`` if the margin is below ``min_margin``. If the
    text is null or has no letters, or the model is empty, both are ``und`` and the margin is 0.
    """
    return with_struct_fields(docs, model.verdict(F.col("text"), min_margin))


def _build_dictionary(texts: list[str], byte_budget: int) -> bytes:
    """Join evenly sized excerpts from the middle of each text, so no text or header dominates."""
    normalizer = CharacterMap(_normalize_character)
    samples = sorted(
        filter(None, (normalizer.words(text).encode() for text in texts)), key=len
    )
    excerpts = []
    for i, sample in enumerate(samples):
        length = min(len(sample), byte_budget // (len(samples) - i))
        start = (len(sample) - length) // 2
        excerpts.append(sample[start : start + length])
        byte_budget -= length
    return b" ".join(excerpts)


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that matches short words in the sample and has little frame overhead.

    The fast strategy with a target length stores literals uncompressed. If they were entropy-coded,
    a match could cost more than it saves, and an unrelated dictionary would score best.
    """
    params = zstandard.ZstdCompressionParameters.from_level(
        3,
        dict_size=len(sample),
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        hash_log=17,
        min_match=5,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(data: bytes, compressor: zstandard.ZstdCompressor) -> int:
    starts = range(0, len(data), _COMPRESSION_CHUNK_BYTES)
    return sum(
        len(compressor.compress(data[start : start + _COMPRESSION_CHUNK_BYTES]))
        for start in starts
    )


def _normalize_character(character: str) -> str:
    """Lowercase a letter or combining mark, and replace any other character with a space.

    Case, digits and punctuation reflect the type of text more than its language.
    """
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
