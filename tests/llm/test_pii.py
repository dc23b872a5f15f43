"""Tests for PII spans. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re

from strata.llm import queries
from strata.llm.pii import find_pii, redact_pii
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    read_rows,
    has_python_udf,
    with_clashing_columns,
)
from tests.support import get_physical_plan

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in reversed(match) if c.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def collect_pii_spans(spark, *texts: str, **options) -> list[list[tuple]]:
    rows = find_pii(make_documents(spark, enumerate(texts)), **options).collect()
    return [list(map(tuple, row.personal_data)) for row in sorted(rows)]


def test_core_pii_types_match_reference_patterns_on_random_text(spark):
    rng = random.Random(4)
    parts = [
        *"a1@.-+_ (é\U0001f642\n",
        "b@c.de",
        "1.2.3.4",
        "0255.",
        "256",
        "4111 1111 1111 1111",
    ]
    parts += [
        "+1 (202) 555-0100",
        "378282246310005",
        "99999999999.",
        " order ",
        " version ",
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randrange(25)))) for n in range(1000, 3000)
    ]
    actual = find_pii(
        with_clashing_columns(make_documents(spark, rows + EDGE_CASE_ROWS))
    ).collect()
    core_spans = [
        (r.doc_id, [s[:3] for s in r.personal_data if s.kind in REFERENCE_PATTERNS])
        for r in actual
    ]
    assert sort_rows(core_spans) == sort_rows(
        (n, find_reference_spans(text)) for n, text in rows + EDGE_CASE_ROWS
    )


def test_validates_matches_by_checksum(spark):
    valid = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "111.444.777-35"]
    invalid = [
        "GB83WEST12345698765432",
        "111.444.777-36",
        "111.111.111-11",
        "4111111111111112",
    ]
    expected = [[("iban", 0, 27, 0.9)], [("iban", 0, 22, 0.9)], [("cpf", 0, 14, 0.65)]]
    assert collect_pii_spans(spark, *valid, *invalid) == expected + [[]] * 4


def test_context_words_adjust_score(spark):
    texts = ["10.0.0.1", "Server: 10.0.0.1", "10.0.0.1 (version)", "observer 10.0.0.1"]
    actual = collect_pii_spans(spark, *texts, "server" + " " * 40 + "10.0.0.1")
    assert [spans[0][3] for spans in actual] == [0.75, 1.0, 0.55, 0.75, 0.75]


def test_low_confidence_pii_types_require_context_word(spark):
    texts = ["123-45-6789", "SSN 123-45-6789", "202-555-0100", "TÉLÉPHONE 202-555-0100"]
    actual = collect_pii_spans(spark, *texts)
    assert actual == [[], [("ssn", 4, 15, 0.65)], [], [("local_phone", 10, 22, 0.65)]]
    assert collect_pii_spans(spark, "123-45-6789", min_score=0.3) == [
        [("ssn", 0, 11, 0.35)]
    ]


def test_handles_long_repetitive_text_and_many_matches(spark):
    long_texts = [
        "7" * 300_000 + ".1",
        "1 " * 200_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
    ]
    *long_text_spans, email_spans = collect_pii_spans(
        spark, *long_texts, "é a@b.example " * 30_000
    )
    assert long_text_spans == [[], [], [], [("email", 0, len(long_texts[3]), 0.9)]]
    assert email_spans == [
        ("email", 14 * n + 2, 14 * n + 13, 0.9) for n in range(30_000)
    ]


def test_redaction_replaces_overlapping_spans_once_and_preserves_other_text(spark):
    redactions = {
        "\ufeff\U0001f642 a@b.example\ufeff, 10.0.0.1": "\ufeff\U0001f642 <email>\ufeff, <ip>",
        "a.10.0.0.1.b.10.0.0.2@b.example!": "<email>!",
        "é a@b.example " * 20_000: "é <email> " * 20_000,
    }
    docs = with_clashing_columns(
        make_documents(spark, [*enumerate(redactions), *EDGE_CASE_ROWS])
    )
    redacted_df = redact_pii(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = [*enumerate(redactions.values()), *EDGE_CASE_ROWS]
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_pii_spans(spark) == []


def test_pii_spans_query_matches_reference_without_python_udf_or_shuffle(spark, corpus):
    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    spans_df = queries.pii_spans(spark, corpus).drop("highest_score")
    assert sort_rows(spans_df.collect()) == sort_rows(expected)
    assert not has_python_udf(
        get_physical_plan(spans_df)
    ) and "Exchange" not in get_physical_plan(spans_df)
