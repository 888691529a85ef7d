"""Tests for secret scanning. All credentials in this module are fake."""

import random
import re
from hashlib import sha256

import pytest

from flowtide.llm.queries import secret_scan
from flowtide.llm.secret_scan import (
    CREDENTIAL_PARTS,
    SCOPE_BOUNDARY_PATTERN,
    SECRET,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_document_texts
from tests.support import collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUp/Key0" * 3 + "MadeUp0"
FRAGMENTS = [
    *[
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:15],
        FAKE_SECRET_KEY,
        "ab12" * 8,
        "f" * 31,
        "Token",
        "api_key",
        "secret",
        "pwd",
    ],
    *[
        "user",
        "host",
        "=",
        "=",
        ": ",
        '"',
        " ",
        " ",
        "madeup12",
        "é😀",
        "\n",
        "\n\n",
        "\n[db]\n",
    ],
    *["db://me:madeup@example.test/x", "x" * 30, "me@example.test", "192.0.2.7"],
]


def find_standalone_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(f"(?ai){ASSIGNMENT_PATTERN}", text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_brute_force(text: str, max_distance: int) -> list[tuple]:
    boundaries = [match.start() for match in re.finditer(SCOPE_BOUNDARY_PATTERN, text)]
    matches = [
        (p, m) for p in CREDENTIAL_PARTS for m in re.finditer(p.pattern, text, re.A)
    ]
    standalone_spans = find_standalone_spans(text)
    findings = []
    for part, match in sorted(matches, key=lambda pair: pair[1].start()):
        counterparts = [
            other
            for other_part, other in matches
            if (part.role == SECRET) != (other_part.role == SECRET)
            and all(
                (boundary <= match.start()) == (boundary <= other.start())
                for boundary in boundaries
            )
        ]
        nearby_offsets = {
            other.start()
            for other in counterparts
            if max(other.start() - match.end(), match.start() - other.end())
            <= max_distance
        }
        is_weak = (part.kind, *match.span()) not in standalone_spans
        if counterparts or not is_weak:
            kind = f"weak_{part.kind}" if is_weak and part.alone_if else part.kind
            findings.append(
                (kind, part.role, *match.span(), is_weak, sorted(nearby_offsets))
            )
    return findings


def scan_finding_kinds(spark, *texts: str) -> list[list[str]]:
    scanned_df = scan_secrets(make_documents_df(spark, dict(enumerate(texts)))).orderBy(
        "doc_id"
    )
    return [[finding.kind for finding in row.findings] for row in scanned_df.collect()]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_query_matches_regex_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for doc_id, text in sorted(read_document_texts(data_dir).items()):
        spans = find_standalone_spans(text or "")
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        digest = sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        serialized_findings = ",".join(
            f"{f[0]}:{f[2]}:{f[3]}" for f in scan_brute_force(text or "", 200)
        )
        expected.append((doc_id, *counts, digest, serialized_findings))
    assert collect_sorted_rows(secret_scan(spark, data_dir)) == expected


@pytest.mark.parametrize("reach", [0, 25, 200])
def test_scan_matches_brute_force_on_random_texts(spark, reach):
    rng = random.Random(reach)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(500)
    ]
    scanned_rows = scan_secrets(
        make_documents_df(spark, dict(enumerate(texts))), reach=reach
    ).collect()
    assert len(scanned_rows) == len(texts)
    for row in scanned_rows:
        assert list(map(tuple, row.findings)) == scan_brute_force(
            texts[row.doc_id] or "", reach
        )


def test_weak_matches_require_counterpart_in_same_scope(spark):
    assert scan_finding_kinds(
        spark,
        FAKE_SECRET_KEY,
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET_KEY}",
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET_KEY}",
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET_KEY}",
        "user=me host=example.test",
        "user=me\nhost=example.test\npassword=abc",
        "[one]\nuser=me\n[two]\npwd=abc",
        "db://me:madeup@example.test",
        "me@example.test at 192.0.2.7:22",
        "me@example.test at 192.0.2.7:22, token: madeup12",
    ) == [
        *[[], ["access", "bare_key"], ["access", "bare_key"], ["access"]],
        *[[], ["user", "host", "weak_assign"], [], ["url", "url_login", "email"]],
        *[[], ["email", "ip_address", "assign"]],
    ]


def test_detects_secret_key_after_long_session_token(spark):
    # Fake AWS credentials profile.
    profile = (
        f"[default]\naws_access_key_id = {FAKE_ACCESS_KEY}\naws_session_token = {'MadeUp' * 150}\n"
        f"aws_secret_access_key = {FAKE_SECRET_KEY}\n[other]\nchecksum = {FAKE_SECRET_KEY}\n"
    )
    assert scan_finding_kinds(spark, profile) == [
        ["user", "access", "assign", "bare_key"]
    ]


def test_short_assignment_suppresses_overlapping_match(spark):
    assert scan_finding_kinds(spark, "token=secret: madeup12", "secret: madeup12") == [
        [],
        ["assign"],
    ]


def test_handles_null_ids_duplicate_rows_and_long_text(spark):
    long_text = f"user=me pwd=abc {'.' * 250} " * 10_000
    rows = [
        (None, FAKE_ACCESS_KEY),
        (None, FAKE_SECRET_KEY),
        (1, f"é {FAKE_ACCESS_KEY}"),
        (1, f"é {FAKE_ACCESS_KEY}"),
        (2, long_text),
    ]
    scanned_df = scan_secrets(make_documents_df(spark, rows))
    assert collect_sorted_rows(
        scanned_df.selectExpr("doc_id", "size(findings)", "array_max(findings.end)")
    ) == [
        *[
            (None, 0, None),
            (None, 1, 20),
            (1, 1, 22),
            (1, 1, 22),
            (2, 20_000, len(long_text) - 252),
        ]
    ]
