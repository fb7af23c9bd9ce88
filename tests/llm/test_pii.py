"""Tests for PII detection and masking. All addresses, numbers and secrets are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline.llm.pii import BASE_KINDS, PiiScanner, mask_pii, with_pii_spans
from tests.llm import brute_force

SCANNER = PiiScanner()
CARD_NUMBER = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"aZ@@...+- ()_é😀\n0159",
    "255",
    "256",
    "1.2.3",
    "b.c",
    "+1 555",
    "0100200",
    CARD_NUMBER,
]


@settings(max_examples=3000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_patterns(text):
    actual = [span for span in SCANNER.spans(text) if span.kind in BASE_KINDS]
    assert actual == brute_force.base_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.example.c@d.example", [("email", "a@b.example.c")]),
        ("1.2.3.256 or 1.2.3.4.5", [("ip", "1.2.3.4")]),
        ("4111 1111 1111 1112 and 9" + CARD_NUMBER + "000", []),
        ("call +1 (555) 010-0200.", [("phone", "+1 (555) 010-0200")]),
        (
            "zoë.b@mail.example",
            [("email", ".b@mail.example"), ("intl_email", "zoë.b@mail.example")],
        ),
        ("ip:2001:DB8::7: refused", [("ipv6", "2001:DB8::7")]),
        ("at [2001:db8:0:0:1:0:0:1]:80.", [("ipv6", "2001:db8:0:0:1:0:0:1")]),
        ("::ffff:192.0.2.1.", [("ip", "192.0.2.1"), ("ipv6", "::ffff:192.0.2.1")]),
        ("12:30:45, x[1::2], std::add, 00:1a:2b:3c:4d:5e, 2001:db8::7g", []),
        ("thanks @some_body!\n    @property\n", [("handle", "@some_body")]),
        (
            "at https://a.example/?uid=7&x=1, not https://a.example/?x=1",
            [("url", "https://a.example/?uid=7&x=1")],
        ),
        ("ftp://me:pw@host/file", [("url", "ftp://me:pw@host/file")]),
        ("Tel. (555) 010-0200, hotel 5550100", [("local_phone", "(555) 010-0200")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 is it",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32", []),
        ("Account no. 12345678, account 2024", [("account", "12345678")]),
        ("SSN 078-05-1120, ssn 000-05-1120", [("ssn", "078-05-1120")]),
        ('MY_TOKEN = "notReal123"; a token of2024thanks', [("secret", "notReal123")]),
    ],
)
def test_detects_exact_spans_of_valid_pii_only(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in SCANNER.spans(text)
    ] == expected


@pytest.mark.parametrize(
    "unit",
    ["1", "0.", "a@", "+1", "http://", "token=", "tel ", "iban ", ":", "a:", "z:"],
)
def test_scans_repeated_anchors_in_linear_time(unit):
    start_time = time.process_time()
    SCANNER.spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_offsets_count_code_points_in_long_text(documents):
    text = "😀İ " * 400_000 + "a@b.example"
    (row,) = with_pii_spans(documents([text])).select("pii").collect()
    assert row.pii == [("email", 1_200_000, len(text))]


def test_masks_all_pii_and_preserves_clean_text(documents):
    texts = [
        None,
        "",
        "Clean text.",
        "Ask zoë.b@mail.example Now",
        f"10.0.0.1 {CARD_NUMBER}",
    ]
    rows = mask_pii(documents(texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        *texts[:3],
        "Ask [INTL_EMAIL] Now",
        "[IP] [CARD]",
    ]
    assert [row.n_chars for row in rows] == [len(row.text or "") for row in rows]
