import random
import re
from hashlib import sha256

import pytest

from cohortflow.llm.queries import secret_scan
from cohortflow.llm.secrets import find_secrets
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, prose

# All credentials, accounts and hosts in this file are fake test data.
ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
BARE_SECRET_KEY = "MadeUp/0" * 5

CASES = {
    1: ("user=bob", []),
    2: ("see https://db.example.org/x and 10.0.0.1, user=bob", []),
    3: ("user=bob\npwd=abc1", ["user=bob", "pwd=abc1"]),
    4: ("user=bob\n \npwd=abc1", []),
    5: ("user=bob\n[other]\npwd=abc1", []),
    6: ("user=bob" + " " * 256 + "pwd=abc1", ["user=bob", "pwd=abc1"]),
    7: ("user=bob" + " " * 257 + "pwd=abc1", []),
    8: (f"😀 {ACCESS_KEY_ID} é {BARE_SECRET_KEY}", [ACCESS_KEY_ID, BARE_SECRET_KEY]),
    9: (BARE_SECRET_KEY, []),
    10: (
        "host=example.org:5432 token=madeup123",
        ["host=example.org:5432", "token=madeup123"],
    ),
    11: ("10.0.0.1. Password: abc", ["10.0.0.1", "Password: abc"]),
    12: ("pwd=abc1 token=abc2", []),
    13: ("server=ftp://example.org/a, pwd=abc1", ["ftp://example.org/a", "pwd=abc1"]),
    14: (prose(0, 50_000) + f" {ACCESS_KEY_ID}", [ACCESS_KEY_ID]),
    15: ("login=al pwd=abc1 login=bo", ["login=al", "pwd=abc1", "login=bo"]),
    None: (f"no id {ACCESS_KEY_ID}", [ACCESS_KEY_ID]),
}


@pytest.fixture(scope="module")
def findings(spark) -> list:
    rows = [(doc_id, text) for doc_id, (text, _) in CASES.items()]
    return (
        find_secrets(make_corpus_df(spark, rows * 2 + make_edge_case_rows()))
        .orderBy("start")
        .collect()
    )


@pytest.mark.parametrize("doc_id", CASES)
def test_weak_matches_require_nearby_partner_in_same_scope(findings, doc_id):
    text, expected = CASES[doc_id]
    assert [
        text[row.start : row.end] for row in findings if row.doc_id == doc_id
    ] == expected


def test_clean_texts_have_no_findings_and_ties_prefer_earlier_partner(findings):
    assert {row.doc_id for row in findings} <= set(CASES)
    assert [row.partner_start for row in findings if row.doc_id == 15] == [9, 0, 9]


def find_strong_matches(text: str) -> list[str]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_scan_matches_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "secret",
        "API_KEY",
        "paſſword",
        "=",
        "=",
        " : ",
        '"',
        " ",
        "\n\n",
        "😀",
    ]
    fragments += [
        "AKIA",
        "0123456789abcdef",
        "0123456789abcdef",
        "ABCDEF",
        "abc1234",
        "user=bob ",
    ]
    rows = [
        (k, "".join(rng.choices(fragments, k=80))) for k in range(300)
    ] + make_edge_case_rows()[:7]
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results_by_id = {
        row.doc_id: row for row in secret_scan(spark, str(tmp_path)).collect()
    }
    assert len(results_by_id) == len(rows)
    for doc_id, text in rows:
        row, expected_spans = results_by_id[doc_id], find_strong_matches(text or "")
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )
    assert all(
        sum(row[column] for row in results_by_id.values()) > 20 for column in (1, 2, 3)
    )


def test_empty_input(spark):
    assert find_secrets(make_corpus_df(spark, [])).collect() == []
