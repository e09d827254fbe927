"""Tests for secret detection and redaction. All credentials in this module are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from nutriq.llm.secret_scan import peak_entropy, redact_secrets, scan_secrets
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

# Fake credentials for testing.
RANDOM_KEY = "q7Zk2Lw9Xv4Bn8Rt1Ym6Pc3Hd5Gs0JfU"
HEX_TOKEN = "9f3c7a1e5b0d4862c9e17f3a5d8b0246"
ACCESS_KEY = "AKIA" + "MADEUP234567"

SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def by_patterns(text, whole_matches=False):
    matches = [
        (match.start(0 if whole_matches else group), rank, kind, match.end(group))
        for rank, (kind, (regex, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(regex, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_secrets(spark, texts, **scan_options):
    scanned = scan_secrets(documents(spark, enumerate(texts)), **scan_options).orderBy(
        "doc_id"
    )
    return [list(map(tuple, row.secrets)) for row in scanned.collect()]


def test_patterns_match_brute_force(spark):
    rng = random.Random(3)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "short",
    ]
    parts += [
        "longvalue",
        "toKen",
        HEX_TOKEN,
        HEX_TOKEN[:31],
        ACCESS_KEY,
        ACCESS_KEY[:-1],
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    # The first match is too short, and it consumes the key name that would start a second match.
    texts += ["token=secret: longenough", f"token={HEX_TOKEN} " * 3000]
    expected = list(map(by_patterns, texts))
    assert collect_secrets(spark, texts, classes=()) == expected
    assert expected[-2] == [] and expected[-1][:2] == [
        ("assign", 6, 38),
        ("hex", 6, 38),
    ]
    expected_whole_matches = [by_patterns(text, whole_matches=True) for text in texts]
    assert (
        collect_secrets(spark, texts, classes=(), whole_matches=True)
        == expected_whole_matches
    )


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("abcdef"[: rng.randrange(1, 7)], k=rng.randrange(1, 40)))
        for _ in range(200)
    ]
    result = documents(spark, enumerate(texts)).select(
        "text", peak_entropy(col("text"), "abcdef", 8)
    )
    for text, actual in result.collect():
        window_counts = [
            Counter(text[start : start + 8]).values() for start in range(len(text) - 7)
        ]
        entropies = [
            -sum(count / 8 * math.log2(count / 8) for count in counts)
            for counts in window_counts
        ]
        assert actual == (
            pytest.approx(max(entropies), abs=1e-9) if entropies else None
        )


def test_entropy_detects_secrets_without_known_pattern(spark):
    padded = "A" * 3060 + RANDOM_KEY
    assert collect_secrets(
        spark, [f"é {RANDOM_KEY}.", HEX_TOKEN.upper(), padded, "A1" * 40]
    ) == [
        [("entropy_base64", 2, 34)],
        [("entropy_hex", 0, 32)],
        [("entropy_base64", 0, len(padded))],
        [],
    ]


def test_detects_random_base32_and_base36_tokens(spark):
    # These tokens are fake.
    rng = random.Random(5)
    base36 = string.ascii_lowercase + string.digits
    base32 = string.ascii_uppercase + "234567"
    token_formats = [(base36, 24), (base36, 32), (base32, 16), (base32, 32)]
    tokens = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet, length in token_formats
        for _ in range(500)
    ]
    non_secrets = [
        f"sha256-{tokens[500]}",
        f"EXAMPLE_{tokens[-1]}",
        "internationalization2024",
        "INTERNATIONALIZED_2",
    ]
    *findings, prefixed_findings = collect_secrets(
        spark, [*tokens, *non_secrets, f"key_{tokens[1000]}"]
    )
    hits = [
        sum(map(bool, findings[start : start + 500]))
        for start in range(0, len(tokens), 500)
    ]
    # About 1 in 28 base32 tokens of 16 characters has no digit and is treated as a word.
    assert all(
        count >= min_hits for count, min_hits in zip(hits, [495, 495, 470, 495])
    ), hits
    assert not any(findings[len(tokens) :]) and prefixed_findings == [
        ("entropy_base32", 0, 20)
    ]


def test_allow_list_suppresses_only_entropy_findings(spark):
    non_secrets = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/v2/quick-jumpy-wizards-flex-9bh",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "abcdefghijklmnopqrstuvwxyz012345",
    ]
    assert all(collect_secrets(spark, non_secrets, allow_list=()))
    assert not any(collect_secrets(spark, non_secrets))
    assert collect_secrets(spark, [f"secret={RANDOM_KEY}"], allow_list=["^q7Z"]) == [
        [("assign", 7, 39)]
    ]


def test_redaction_merges_overlapping_secrets(spark):
    texts = [f'\ufeff😀 token = "{HEX_TOKEN}" and {RANDOM_KEY}']
    texts += [f"{ACCESS_KEY}\nsecret=x.{HEX_TOKEN}.y.{HEX_TOKEN}.z é"]
    redacted = redact_secrets(documents(spark, enumerate(texts)), "#")
    assert collect_sorted(redacted) == [
        (0, '\ufeff😀 token = "#" and #'),
        (1, "#\nsecret=# é"),
    ]


def test_redaction_does_not_truncate_text_with_invalid_utf8(spark):
    # Synthetic invalid UTF-8: Latin-1, truncated multibyte characters, and unexpected continuation bytes.
    invalid_utf8 = [b"caf\xe9", b"\xf0", b"\xe2\x82 \xe2\x82", b"\x80\x80"]
    texts = [prefix + b" token=madeup1234 and the end" for prefix in invalid_utf8]
    docs = documents(
        spark, enumerate(texts + invalid_utf8), "doc_id bigint, text binary"
    )
    redacted = redact_secrets(docs.withColumn("text", col("text").cast("string")), "#")
    expected = [
        text.decode(errors="replace").replace("madeup1234", "#").encode()
        for text in texts
    ]
    assert collect_sorted(redacted, "doc_id", col("text").cast("binary")) == list(
        enumerate(expected + invalid_utf8)
    )


def test_edge_case_rows_pass_through_without_python_udfs_or_shuffles(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows())).withColumn(
        "secrets", lit("mine")
    )
    assert collect_sorted(redact_secrets(docs)) == collect_sorted(docs)
    scanned = scan_secrets(docs)
    assert collect_sorted(scanned, "doc_id", "secrets") == sort_rows(
        (doc_id, []) for doc_id, _ in edge_case_rows()
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scanned))
    assert scan_secrets(documents(spark, [])).collect() == []
