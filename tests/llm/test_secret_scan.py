"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re

from closebell.llm.secret_scan import BASE_PATTERNS, scan_secrets
from tests.llm.corpus import to_multiset, make_df, make_edge_case_documents

FILES_SCHEMA = "doc_id long, text string, repo string, user string"
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def find_spans_brute_force(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def run_secret_scan(spark, rows, **options):
    return scan_secrets(
        make_df(spark, rows, FILES_SCHEMA), repository="repo", owner="user", **options
    )


def test_spans_match_brute_force_on_random_and_edge_case_documents(spark):
    rng = random.Random(2)
    fragments = [
        "PassWord",
        "token",
        "to\u212aen",
        "api_key",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "Q7" * 3, "c0ffee" * 3]
    documents = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(200)
    ] + make_edge_case_documents()
    documents += [(200, "token=secret: abcdefgh"), (201, "token=k3j4h5g6f7 " * 20_000)]
    result = run_secret_scan(
        spark,
        [(*document, None, None) for document in documents],
        patterns=BASE_PATTERNS,
    ).collect()
    actual = [
        (
            row.doc_id,
            [(finding.kind, finding.start, finding.end) for finding in row.findings],
        )
        for row in result
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, find_spans_brute_force(text)) for doc_id, text in documents
    )


def test_owner_count_distinguishes_examples_from_live_credentials(no_broadcast):
    live_secret = "Xq7Lm2Vt9Rk4Zp8Wn3Hs"
    example_secret = "Bd5Gj1Ny6Tc0Mf7Qa2Ke"
    rows = [
        (n, f"password=fromthemanual {example_secret}", "docs", f"user{n}")
        for n in range(5)
    ]
    rows += [
        (10 + n, f"secret: h8s2k1p0zz {live_secret}", f"repo{n}", "ann")
        for n in range(6)
    ]
    rows += [(20, "token=f0rk3d4w4y", "app", "ann")] * 3 + [
        (21, "TOKEN = 'f0rk3d4w4y'", "app", None)
    ]
    rows += [(30, "api_key=your_key_here", "app", "ann")]
    result = run_secret_scan(no_broadcast, rows).collect()
    findings_by_id = {
        row.doc_id: [
            (f.kind, f.n_repositories, f.n_owners, f.status) for f in row.findings
        ]
        for row in result
    }
    assert findings_by_id[0] == [("assign", 5, 5, "example")]
    assert findings_by_id[10] == [("assign", 6, 1, "live"), ("opaque", 6, 1, "live")]
    assert findings_by_id[20] == findings_by_id[21] == [("assign", 2, 2, "shared")]
    assert findings_by_id[30] == [("assign", 1, 1, "placeholder")]
    assert "h8s2k1p0zz" not in str(result)


def test_empty_input(spark):
    assert run_secret_scan(spark, []).isEmpty()
