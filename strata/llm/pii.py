"""PII detection and redaction in pure Spark SQL, without a shuffle.

A regular expression finds candidate spans, a validator checks them, and context words adjust their
score. The patterns use possessive quantifiers and match only from the start of a run of their
characters, so they take linear time and don't grow the stack on any input.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from strata.functions.sql import literal
from strata.llm.documents import TEXT
from strata.llm.spans import let, exclusive_prefix_sums
from strata.operators.frames import with_columns

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``pattern`` is a Java regex, and ``clue`` is a cheaper prefilter that must match any text that
    ``pattern`` does. ``validator`` builds a SQL predicate from the SQL expression for a match. A
    valid match starts at ``score``; nearby ``supporting`` words raise it, ``doubting`` ones lower it.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    validator: Callable[[str], str] | None = None
    supporting: tuple[str, ...] = ()
    doubting: tuple[str, ...] = ()


def passes_luhn(match: str) -> str:
    """Build a SQL predicate that checks for 13 to 19 digits with a valid Luhn checksum."""
    digit = "ascii(substr(digits, -place, 1)) - 48"
    term = f"if(place % 2 = 1, {digit}, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[{digit}])"
    total = (
        f"aggregate(sequence(1, length(digits)), 0, (total, place) -> total + {term})"
    )
    return let(
        "digits",
        _extract_digits(match),
        f"length(digits) BETWEEN 13 AND 19 AND {total} % 10 = 0",
    )


def passes_mod_97(match: str) -> str:
    """Build a SQL predicate that checks an IBAN's length and mod-97 checksum."""
    char_code = "ascii(substr(plain, (place + 3) % length(plain) + 1, 1))"
    step = f"if({char_code} < 65, rest * 10 + {char_code} - 48, rest * 100 + {char_code} - 55) % 97"
    remainder = f"aggregate(sequence(1, length(plain)), 0, (rest, place) -> {step})"
    return let(
        "plain",
        f"replace({match}, ' ')",
        f"length(plain) BETWEEN 15 AND 34 AND {remainder} = 1",
    )


def passes_mod_11(match: str) -> str:
    """Build a SQL predicate for a Brazilian CPF with valid check digits and not all digits equal."""

    def check_digit_matches(position: int) -> str:
        term = f"(ascii(substr(digits, place, 1)) - 48) * ({position + 1} - place)"
        total = f"aggregate(sequence(1, {position - 1}), 0, (total, place) -> total + {term})"
        return f"{total} * 10 % 11 % 10 = ascii(substr(digits, {position}, 1)) - 48"

    not_all_equal = "digits != repeat(left(digits, 1), 11)"
    return let(
        "digits",
        _extract_digits(match),
        f"{not_all_equal} AND {check_digit_matches(10)} AND {check_digit_matches(11)}",
    )


def has_valid_octets(match: str) -> str:
    """Build a SQL predicate that checks that every IPv4 octet is at most 255."""
    return f"forall(split({match}, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"


def has_phone_length(match: str) -> str:
    """Build a SQL predicate that checks for the 9 to 15 digits of an international phone number."""
    return f"length({_extract_digits(match)}) BETWEEN 9 AND 15"


_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_WORDS = ("order", "invoice", "tracking", "serial", "isbn", "imei", "sku")

# The first five reach MIN_SCORE regardless of context; the last two need a supporting word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        score=0.9,
        supporting=("email", "mail", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        clue=r"\.[0-9]",
        score=0.75,
        validator=has_valid_octets,
        supporting=("ip", "host", "server", "client", "login"),
        doubting=("version", "release", "section", "build"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        clue="[0-9]",
        score=0.8,
        validator=passes_luhn,
        supporting=(
            "card",
            "credit",
            "debit",
            "karte",
            "kreditkarte",
            "carte",
            "tarjeta",
        ),
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        score=0.75,
        validator=has_phone_length,
        supporting=_PHONE_WORDS,
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        clue="[A-Z][0-9]",
        score=0.9,
        validator=passes_mod_97,
        supporting=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "cpf",
        r"(?<![0-9])[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}(?![0-9])",
        clue="-[0-9]",
        score=0.65,
        validator=passes_mod_11,
        supporting=("cpf", "contribuinte", "taxpayer"),
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        clue="-[0-9]",
        score=0.35,
        supporting=("ssn", "social security"),
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,5}[ .-][0-9]{4}"
        r"(?![ .-]?[0-9])",
        clue="[0-9]{4}",
        score=0.35,
        supporting=_PHONE_WORDS,
        doubting=_SERIAL_WORDS,
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace ``personal_data``, an array of (kind, start, end, score) for the full text.

    Offsets are zero-based code point positions with an exclusive end. Spans are ordered by
    recognizer, then by position. Each kind uses leftmost non-overlapping matches, and an invalid
    match is dropped without retrying its substrings; different kinds may overlap. Null and empty
    texts have no spans. Rows are processed independently, so duplicates and null ids are preserved.
    """
    spans = f"concat({', '.join(map(_valid_spans, recognizers))})"
    filtered_spans = (
        f"filter({spans}, span -> span.score >= {literal(float(min_score))})"
    )
    return with_columns(docs, personal_data=let("_text", TEXT, filtered_spans))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span detected by ``find_pii`` with ``<kind>``, preserving all rows and columns.

    Overlapping spans are merged and take the kind of the first. Null text stays null.
    """
    rows = docs.selectExpr("text", "struct(*) AS doc")
    redacted_text = expr(
        f"if(size(personal_data) = 0, text, {_redact_spans('personal_data')})"
    )
    annotated = find_pii(rows, recognizers, min_score)
    return annotated.select(
        col("doc").withField("text", redacted_text).alias("doc")
    ).select("doc.*")


def _redact_spans(spans: str) -> str:
    """Build SQL that replaces each group of overlapping ``spans`` in the text with a placeholder.

    Starts and ends are sorted separately; a group begins at any start not before the previous end.
    The text is sliced as fixed-width UTF-32, so locating an offset doesn't require a scan.
    """
    starts = f"sort_array(transform({spans}, span -> struct(span.start AS at, span.kind AS kind)))"
    gap_start = "coalesce(get(_ends, i - 1), 0)"
    gap_end = "coalesce(get(_starts, i).at, length(text))"
    gap = f"decode(X'0000FEFF' || substr(_wide, 4 * {gap_start} + 1, 4 * ({gap_end} - {gap_start})), 'UTF-32')"
    segment = f"if({gap_end} < {gap_start}, '', {gap} || coalesce('<' || get(_starts, i).kind || '>', ''))"
    joined = f"array_join(transform(sequence(0, size(_starts)), i -> {segment}), '')"
    redacted = let("_wide", f"encode({TEXT}, 'UTF-32')", joined)
    return let("_starts", starts, let("_ends", f"sort_array({spans}.end)", redacted))


def _valid_spans(recognizer: Recognizer) -> str:
    """Build SQL that maps each match in ``_text`` to a scored span, or to null if it is invalid.

    Spark's regex functions return matches without their offsets. Splitting on the same pattern
    returns the gaps between matches, which provide both the offsets and the surrounding context.
    """
    pattern = literal(recognizer.pattern)
    lengths = "zip_with(_gaps, _matches, (gap, hit) -> length(gap) + coalesce(length(hit), 0))"
    span = (
        f"named_struct('kind', {literal(recognizer.kind)},"
        " 'start', _offsets[i] + length(_gaps[i]), 'end', _offsets[i + 1],"
        f" 'score', {_score(recognizer, '_gaps[i]', '_gaps[i + 1]')})"
    )
    is_valid = recognizer.validator("hit") if recognizer.validator else "true"
    spans = f"transform(_matches, (hit, i) -> if({is_valid}, {span}, NULL))"
    spans = let(
        "_gaps",
        f"split(_text, {pattern})",
        let("_offsets", exclusive_prefix_sums(lengths), spans),
    )
    matches = f"regexp_extract_all(_text, {pattern}, 0)"
    matches = f"if(_text RLIKE {literal(recognizer.clue)}, {matches}, array())"
    return let("_matches", matches, f"if(size(_matches) = 0, array(), {spans})")


def _score(recognizer: Recognizer, before: str, after: str) -> str:
    def context_contains_any(words: Sequence[str]) -> str:
        pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
        return f"int(context RLIKE {literal(pattern)})" if words else "0"

    context = f"right({before}, {CONTEXT_CHARACTERS}) || ' ' || left({after}, {CONTEXT_CHARACTERS})"
    has_boost = context_contains_any(recognizer.supporting)
    has_penalty = context_contains_any(recognizer.doubting)
    score = f"{recognizer.score} + {CONTEXT_BOOST} * {has_boost} - {CONTEXT_PENALTY} * {has_penalty}"
    return let("context", context, f"double(greatest(0, least(1, {score})))")


def _extract_digits(match: str) -> str:
    return f"regexp_replace({match}, '[^0-9]', '')"
