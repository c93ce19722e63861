"""All credentials, accounts and hosts in this file are synthetic test data."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import pytest

from meteospark.llm.corpus import DOCUMENTS
from meteospark.llm.queries import secret_report
from meteospark.llm.secret_scan import (
    DETECTORS,
    _candidates,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    texts_by_id,
    deduplicate_by_id,
)
from tests.support import write_table

FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 3
FAKE_OPAQUE_TOKEN = "Made/Up+4Tests" * 3
FAKE_HEX_TOKEN = "0123abcd" * 3

# Each case pairs an input text with its expected findings, given as (kind, matched text).
CASES = [
    (
        f"{FAKE_ACCESS_KEY} {FAKE_OPAQUE_TOKEN}",
        [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_OPAQUE_TOKEN)],
    ),
    (f"an image {FAKE_OPAQUE_TOKEN}", []),
    (f"{FAKE_ACCESS_KEY}\n \n{FAKE_OPAQUE_TOKEN}", [("access", FAKE_ACCESS_KEY)]),
    (
        f"[one]\n{FAKE_ACCESS_KEY}\n[two]\n{FAKE_OPAQUE_TOKEN}",
        [("access", FAKE_ACCESS_KEY)],
    ),
    (
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_OPAQUE_TOKEN}",
        [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_OPAQUE_TOKEN)],
    ),
    (f"{FAKE_OPAQUE_TOKEN}{' ' * 201}{FAKE_ACCESS_KEY}", [("access", FAKE_ACCESS_KEY)]),
    ("😀 user: ann\npwd=x!y", [("account", "ann"), ("passcode", "x!y")]),
    ("user: ann at https://db.example.org", []),
    (f"pwd=x!y {FAKE_OPAQUE_TOKEN}", []),
    (
        f"{FAKE_HEX_TOKEN} for https://db.example.org",
        [("hex", FAKE_HEX_TOKEN), ("endpoint", "db.example.org")],
    ),
    ("user: ann spin: fast", []),
]


@pytest.fixture(scope="module")
def parts(spark) -> list:
    return (
        find_secrets(documents(spark, enumerate(text for text, _ in CASES)))
        .orderBy("start")
        .collect()
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_low_confidence_candidates_require_complementary_match_in_scope(parts, number):
    text, expected = CASES[number]
    doc_findings = [finding for finding in parts if finding.doc_id == number]
    assert [
        (finding.kind, text[finding.start : finding.end]) for finding in doc_findings
    ] == expected
    assert all(finding.linked == (len(expected) > 1) for finding in doc_findings)


def find_high_confidence_spans(text: str) -> list[str]:
    detectors = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(findings)]


def test_secret_report_matches_reference_regex_scan(spark, data):
    rng = random.Random(9)
    fragments = [
        "token",
        "API_Key",
        "paſſword",
        "=",
        " : ",
        '"',
        " ",
        "\n\n",
        "😀",
        "é",
        "abc",
    ]
    fragments += [FAKE_HEX_TOKEN, FAKE_HEX_TOKEN[1:], FAKE_ACCESS_KEY[:19], "Z"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(200)]
    rows += [
        (200, "token=token : abcdefg"),
        (201, f"user=ann secret='{FAKE_HEX_TOKEN}' " * 3_000),
        *make_edge_case_documents(),
    ]
    write_table(
        data, DOCUMENTS, ({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    )

    report = secret_report(spark, data).orderBy("doc_id").collect()
    for row, (doc_id, text) in zip(
        report, deduplicate_by_id(rows).items(), strict=True
    ):
        spans = find_high_confidence_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[:5] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ] == spans


def test_assignment_span_starts_at_key_name(spark, data):
    write_table(
        data,
        DOCUMENTS,
        [{"doc_id": 1, "text": f'😀 Token = "{FAKE_HEX_TOKEN}" secret=short'}],
    )
    [row] = secret_report(spark, data).collect()
    assert row.spans == "assign:2:35,hex:11:35"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_hint_prefilter_does_not_drop_documents_with_single_secret(spark):
    key_names = (
        "password",
        "PASSWD",
        "Secret",
        "token",
        "apikey",
        "API_KEY",
        "pass",
        "passphrase",
        "pwd",
        "PIN",
    )
    separators = ("=", ":", '":"', "'='", "   = ", '" :')
    secrets = [
        f"{name}{separator}madeup" for name, separator in product(key_names, separators)
    ] + [FAKE_ACCESS_KEY[:20], FAKE_HEX_TOKEN, FAKE_OPAQUE_TOKEN[:20]]
    texts = [
        template.format(secret)
        for secret in secrets
        for template in ("{}\nuser=ann", "user=ann é{}")
    ]
    docs_df = documents(spark, enumerate(texts))
    findings = sorted(find_secrets(docs_df).collect())
    assert {finding.doc_id for finding in findings} == set(range(len(texts)))
    assert findings == sorted(
        find_secrets(
            docs_df, [replace(detector, hint="") for detector in DETECTORS]
        ).collect()
    )


def test_redaction_merges_overlapping_spans_and_preserves_clean_documents(spark):
    rows = [
        (1, f'😀 token = "{FAKE_HEX_TOKEN}" and {FAKE_ACCESS_KEY}'),
        (2, f"{FAKE_HEX_TOKEN} first"),
        (3, "no token here"),
        *make_edge_case_documents(),
    ]
    expected = deduplicate_by_id(rows) | {
        1: '😀 token = "[REDACTED]" and [REDACTED]',
        2: "[REDACTED] first",
    }
    assert texts_by_id(redact_secrets(documents(spark, rows))) == expected
    assert redact_secrets(documents(spark, [])).count() == 0


def test_regex_filter_is_not_pushed_below_repartition(spark, capsys):
    docs_df = (
        spark.range(10).selectExpr("id AS doc_id", "string(id) AS text").repartition(4)
    )
    _candidates(docs_df, DETECTORS).explain()
    post_shuffle_plan, _, pre_shuffle_plan = capsys.readouterr().out.partition(
        "RoundRobinPartitioning"
    )
    assert (
        "RLIKE" in post_shuffle_plan
        and "Range" in pre_shuffle_plan
        and "RLIKE" not in pre_shuffle_plan
    )
