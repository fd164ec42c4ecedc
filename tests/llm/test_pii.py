"""Tests for PII detection and masking. All addresses and numbers here are synthetic or published test values."""

import hashlib
import re

import pytest

from msgsift.llm import queries
from msgsift.llm.pii import find_personal_data, mask_personal_data
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    make_documents,
    make_edge_case_documents,
    texts_by_doc_id,
)
from tests.support import collect_rows


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_luhn_valid(digits: list[int]) -> bool:
    doubled = [
        digit * 2 if i % 2 else digit for i, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 if value > 9 else value for value in doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(float(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}
EXAMPLES = {
    "Pay to GB82 WEST 1234 5698 7654 32 today": [
        ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
    ],
    "IBAN DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
    "IBAN DE89370400440532013002.": [],
    "😀 Amex 3782 822463 10005": [("other_card", "3782 822463 10005", 0.9)],
    "order 378282246310005": [],
    "order 4111111111111111": [("card", "4111111111111111", 0.5)],
    "card 4111111111111112": [],
    "4111111111111111 5500005555555559": [
        ("other_card", "4111111111111111", 0.55),
        ("other_card", "5500005555555559", 0.55),
    ],
    "SSN: 078-05-1120": [("ssn", "078-05-1120", 0.75)],
    "SSN: 666-05-1120": [],
    "part 078-05-1120 and (212) 555-0100": [],
    "Call (212) 555-0100": [("local_phone", "(212) 555-0100", 0.7)],
    "Call +1 (212) 555-0100": [("phone", "+1 (212) 555-0100", 1.0)],
    "from 2001:db8::7334 at 12:30:45, std::map": [("ipv6", "2001:db8::7334", 0.6)],
    "version 1.2.3.4": [("ip", "1.2.3.4", 0.35)],
    "a" * 1_000_000 + "@ " + "1" * 1_000_000 + ".2": [],
}


def test_query_matches_reference_rules(spark, corpus):
    results = collect_rows(queries.personal_data(spark, corpus.path))
    texts = texts_by_doc_id(corpus)
    assert sorted(row["doc_id"] for row in results) == list(texts)
    for row in results:
        spans = []
        for kind, (pattern, is_valid) in REFERENCE_RULES.items():
            matches = [
                match
                for match in re.finditer(pattern, texts[row["doc_id"]])
                if is_valid(match[0])
            ]
            assert row[f"n_{kind}"] == len(matches)
            spans += [f"{kind}:{match.start()}:{match.end()}" for match in matches]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["spans"].startswith(",".join(spans))


def test_matches_are_validated_by_checksum_and_scored_by_context(spark):
    for row in collect_rows(
        find_personal_data(make_documents(spark, enumerate(EXAMPLES)))
    ):
        text = row["text"]
        spans = [
            (
                span["kind"],
                text[span["start"] : span["end"]],
                pytest.approx(span["score"]),
            )
            for span in row["pii"]
        ]
        assert spans == EXAMPLES[text]


def test_masking_merges_overlapping_spans(spark):
    rows = [(1, "é a@10.0.0.1 or +44 20 7946 0958!"), (2, None), (3, "nothing")]
    masked = mask_personal_data(make_documents(spark, rows))
    assert sorted(masked.collect()) == [
        (1, "é <EMAIL> or <PHONE>!"),
        (2, None),
        (3, "nothing"),
    ]


def test_edge_case_rows(spark):
    result = find_personal_data(make_edge_case_documents(spark))
    assert [row["pii"] for row in collect_rows(result)] == [[]] * len(EDGE_CASE_ROWS)
    assert_extra_columns_unchanged(result, "pii")
    assert find_personal_data(make_edge_case_documents(spark).limit(0)).isEmpty()
