"""Building small corpora. All texts, languages and insults are made up for the tests."""

import random
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_TEXT = pa.string()
_LONG = pa.int64()
_FLAG = pa.int32()
_COLUMNS = {
    "documents": {"doc_id": _LONG, "text": _TEXT, "lang": _TEXT, "source": _TEXT},
    "labels": {"doc_id": _LONG, "quality": _FLAG, "toxic": _FLAG},
    "benchmark": {"item_id": _TEXT, "text": _TEXT},
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
}

SYLLABLES = {
    "kana": ["ka", "mi", "no", "ta", "ru", "shi", "yo", "ne", "ho", "wa", "ku", "se"],
    "norr": ["sk", "ør", "fj", "eld", "gr", "und", "st", "æv", "br", "ing", "tv", "ås"],
    "slav": ["пр", "ов", "ск", "ий", "за", "ст", "ен", "до", "жи", "ла", "мы", "ть"],
}

# Covers null, empty, blank and very long texts, a null ID, a duplicate row and a reused ID.
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "kana", "web"),
    (3, " \t\n", "kana", "web"),
    (4, " ".join(f"kami{i}" for i in range(40_000)), "kana", "books"),
    (None, "noru shiyo neho waku", "kana", "web"),
    (5, "taru mino kase howa", None, "web"),
    (5, "taru mino kase howa", None, "web"),
    (6, "skør fjeld 😀 grund", "norr", None),
    (6, "1234 5678", "norr", "books"),
]


def prose(rng: random.Random, words: int, language: str = "kana") -> str:
    """Generate random text in a synthetic language, with one to four syllables per word."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text that is all caps, symbol-heavy or highly repetitive."""
    tokens = prose(rng, words).split()
    noisy_variants = [
        [f"{word.upper()}!!!" for word in tokens],
        [f"{word} {rng.choice(['>>', '~~', '=='])}" for word in tokens],
        [word for word in tokens[:3] for _ in range(words // 3)],
    ]
    return " ".join(rng.choice(noisy_variants))


def assign_fold(doc_id: int, num_folds: int) -> int:
    """Hash a document ID to its fold for the train/holdout split."""
    return zlib.crc32(str(doc_id).encode()) % num_folds


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create an input table in up to three partitions. Omitted trailing columns are null."""
    return spark.createDataFrame(_arrow_table(name, rows)).coalesce(3)


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in _COLUMNS:
        pq.write_table(
            _arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(_COLUMNS[name], row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(_COLUMNS[name]))
