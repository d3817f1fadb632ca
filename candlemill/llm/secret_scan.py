"""Incremental secret scanning across all file versions, deduplicated by content hash.

Each distinct text is a *blob*, keyed by its SHA-256. A ledger records which rule versions have
scanned each blob, along with their matches. A run scans only the (blob, rule version) pairs missing
from the ledger, then joins the findings back to every row with that blob.
"""

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from candlemill.llm.columns import pack_row, unpack_row
from candlemill.llm.texts import decode_utf8, map_text_chunks
from candlemill.operators.groups import MAX_BROADCAST_ROWS, salted_left_join
from candlemill.sources import folders
from candlemill.sources.stored import materialize, read_parts

_MATCHES_SCHEMA = "array<struct<rule: string, start: bigint, end: bigint>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, matches {_MATCHES_SCHEMA}"


@dataclass(frozen=True)
class Rule:
    """A regex rule that detects one kind of secret using leftmost, non-overlapping matches.

    A match is dropped if its capture ``group`` is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.group} {self.min_length} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return each full match's (start, end) in code points. Case folding is ASCII-only."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            m.span() for m in matches if len(m[self.group] or "") >= self.min_length
        ]


# Generic secret patterns: credential assignments, access key ids and long hex strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f][0-9a-f]{15,}"),
)

# Credentials that can be identified by their documented format.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("github_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


class BlobLedger:
    """An append-only Parquet table of the rule versions applied to each blob, and their matches.

    Rows are independent, so interrupted or concurrent runs are safe. The ledger stores only match
    offsets, never the secrets themselves.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def entries(self) -> DataFrame:
        """Return one row of ``blob``, ``rules`` and ``matches`` per recorded scan of a blob."""
        paths = [self._path] if folders.exists(self._spark, self._path) else []
        return read_parts(self._spark, _LEDGER_SCHEMA, paths)

    def append(self, entries: DataFrame) -> None:
        """Append scan results to the ledger."""
        entries.write.mode("append").parquet(self._path)


def scan_secrets(
    versions: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[Rule] = RULES,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Incrementally scan each row's full ``text``, update the ledger and return the findings.

    The ``key`` columns identify a file version, e.g. a path and a commit. All input rows are
    preserved, including duplicates and null keys. The output drops ``text`` and adds the
    hex-encoded ``blob`` and ``findings`` (``kind``, ``start``, ``end``), sorted by start offset and
    then by rule order. Null text is treated as the empty blob.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = pack_row(
        versions, text=text, blob=F.unhex(F.sha2(text, 256)), version=F.xxhash64(*key)
    )
    metadata = materialize(
        rows.drop("text").withColumn("row", F.col("row").dropFields("text"))
    )

    pending = materialize(_find_pending_blobs(metadata, ledger.entries(), rules))
    if pending_count := pending.count():
        # If few blobs are pending, a broadcast semi join avoids shuffling the other versions.
        if pending_count <= min(MAX_BROADCAST_ROWS, metadata.count() // 2):
            rows = rows.join(F.broadcast(pending.select("version")), "version", "semi")
        ledger.append(
            _scan_blobs(_deduplicate_blobs(rows).join(pending, "blob"), rules)
        )

    joined = salted_left_join(
        metadata, _get_current_findings(ledger.entries(), rules), "blob", "version"
    )
    output_cols = {
        "blob": F.lower(F.hex("blob")),
        "findings": F.coalesce("findings", F.array()),
    }
    return unpack_row(joined.withColumns(output_cols), *output_cols)


def _find_pending_blobs(
    metadata: DataFrame, entries: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return blobs that at least one rule has not scanned, each with one ``version`` holding it."""
    scanned = entries.groupBy("blob").agg(
        F.flatten(F.collect_list("rules")).alias("seen")
    )
    blobs = metadata.groupBy("blob").agg(F.min("version").alias("version"))
    blobs = blobs.join(scanned, "blob", "left").withColumn(
        "seen", F.coalesce("seen", F.array())
    )
    return blobs.where(F.size(F.array_except(_versions(rules), "seen")) > 0)


def _deduplicate_blobs(rows: DataFrame) -> DataFrame:
    """Return one compressed ``content`` per blob, deduplicating map-side before the shuffle."""
    return rows.select(
        "blob", _compressed(F.col("text")).alias("content")
    ).dropDuplicates(["blob"])


def _compressed(text: Column) -> Column:
    """Compress text with zstd, roughly halving shuffle size compared to the shuffle codec alone."""

    def make_compressor() -> Callable[[list[bytes]], list[bytes]]:
        compressor = zstandard.ZstdCompressor(level=1)
        return lambda texts: list(map(compressor.compress, texts))

    return map_text_chunks(text, make_compressor, "binary")


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob's ``content`` with the rules not in ``seen`` and return ledger entries."""
    rules_by_version = {rule.version: rule for rule in rules}
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    @F.arrow_udf(_MATCHES_SCHEMA)
    def find_matches(contents: pa.Array, pending_rules: pa.Array) -> pa.Array:
        decompressor = zstandard.ZstdDecompressor()
        results = []
        for content, versions in zip(contents, pending_rules.to_pylist(), strict=True):
            text = decode_utf8(decompressor.decompress(content.as_py()))
            matches = [
                (v, *span) for v in versions for span in rules_by_version[v].spans(text)
            ]
            results.append(matches)
        return pa.array(results, arrow_type)

    pending = blobs.withColumn("rules", F.array_except(_versions(rules), "seen"))
    return pending.select(
        "blob", "rules", find_matches("content", "rules").alias("matches")
    )


def _get_current_findings(entries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return findings per blob for the current rule versions, omitting blobs with no matches."""
    matches = entries.select("blob", F.inline("matches"))
    ranked = matches.withColumn(
        "order", F.array_position(_versions(rules), F.col("rule"))
    )
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")

    def to_finding(match: Column) -> Column:
        kind = F.element_at(kinds, match["order"].cast("int"))
        return F.struct(
            kind.alias("kind"), *[match[name].alias(name) for name in ("start", "end")]
        )

    sorted_matches = F.array_sort(F.collect_set(F.struct("start", "order", "end")))
    by_blob = ranked.where("order > 0").groupBy("blob")
    return by_blob.agg(F.transform(sorted_matches, to_finding).alias("findings"))


def _versions(rules: Sequence[Rule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<string>")
