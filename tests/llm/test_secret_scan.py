"""Finding secrets, and scanning no content twice. All credentials are made up for the tests."""

import hashlib
from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from candlemill.llm import queries, secret_scan
from candlemill.llm.secret_scan import BlobLedger, Rule, scan_secrets
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import write_corpus

# Each case is (text, spans matched by generic rules, spans matched by published formats).
FINDINGS = [
    (None, "", ""),
    ("", "", ""),
    ("token=elevenchars AKIA0123456789ABC 0123456789abcde", "", ""),
    ("😀 Api_Key' : 'twelve/chars'", "assign:2:26", ""),
    ("AKIA0123456789ABCD", "access:0:18", ""),
    ("secret=0123456789abcdef", "assign:0:23,hex:7:23", ""),
    ("secret=0123456789abcdef", "assign:0:23,hex:7:23", ""),
    ("token=token: notconsidered", "", ""),
    ("ſecret=notasecretatall", "", ""),
    ("db://user:example@host", "", "url_password:2:18"),
    ("x" * 500_000 + "0" * 16, "hex:500000:500016", ""),
]


def test_spans_use_code_point_offsets_and_short_matches_are_dropped(spark, tmp_path):
    docs = [(doc_id, text) for doc_id, (text, *_) in enumerate(FINDINGS)]

    report = queries.secret_findings(spark, write_corpus(tmp_path, documents=docs))

    expected = [
        (
            doc_id,
            *[generic_spans.count(kind) for kind in ("assign", "access", "hex")],
            hashlib.sha256(generic_spans.encode()).hexdigest(),
            generic_spans + format_spans,
        )
        for doc_id, (_, generic_spans, format_spans) in enumerate(FINDINGS)
    ]
    assert_same_rows(collect_rows(report), expected)


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path / "ledger"))
    pin_rule = Rule("pin", r"\d+", min_length=4)
    word_rule = Rule("word", "hush")
    history = [
        ("a.txt", 1, "hush 1234"),
        ("a.txt", 2, "123"),
        ("copy.txt", 2, "hush 1234"),
    ]

    def scan_finding_kinds(versions: list[tuple], rules: list[Rule]) -> list[list[str]]:
        files = spark.createDataFrame(
            versions, "path string, commit int, text string"
        ).coalesce(2)
        report = scan_secrets(files, ledger, rules, key=["path", "commit"])
        rows = collect_rows(report.select("path", "commit", "findings.kind"))
        return [kinds for *_, kinds in sorted(rows)]

    def count_scans() -> Counter:
        return Counter(
            version for entry in ledger.entries().collect() for version in entry.rules
        )

    assert scan_finding_kinds(history, [pin_rule, word_rule]) == [
        ["word", "pin"],
        [],
        ["word", "pin"],
    ]
    assert count_scans() == {pin_rule.version: 2, word_rule.version: 2}

    short_pin_rule = replace(pin_rule, min_length=3)
    updated_history = [*history, ("new.txt", 3, "hush")]
    for _ in range(2):
        actual = scan_finding_kinds(updated_history, [short_pin_rule, word_rule])
        assert actual == [["word", "pin"], ["pin"], ["word", "pin"], ["word"]]
        assert count_scans() == {
            pin_rule.version: 2,
            short_pin_rule.version: 3,
            word_rule.version: 3,
        }


def test_duplicate_rows_are_scanned_once_and_all_reported(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path / "ledger"))
    duplicates = spark.range(300).selectExpr(
        "bigint(null) AS doc_id", "'AKIA0123456789ABCD' AS text"
    )

    report = scan_secrets(duplicates, ledger)

    assert ledger.entries().count() == 1
    assert collect_rows(report.select("findings.kind")) == [(["access"],)] * 300


def test_incremental_scan_compresses_only_new_content(spark, tmp_path, monkeypatch):
    ledger = BlobLedger(spark, str(tmp_path / "ledger"))
    history = spark.range(42).selectExpr(
        "id AS doc_id", "if(id < 40, 'old', 'new') || id AS text"
    )
    scan_secrets(history.filter("doc_id < 40"), ledger)
    original_compress = secret_scan._compressed

    def fail_on_old_content(text):
        return original_compress(
            F.when(text.startswith("old"), F.raise_error(text)).otherwise(text)
        )

    monkeypatch.setattr(secret_scan, "_compressed", fail_on_old_content)

    assert scan_secrets(history, ledger).count() == 42
    assert ledger.entries().count() == 42
