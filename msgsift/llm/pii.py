"""Detect and mask personally identifiable information (PII) without a shuffle.

A regex finds candidate spans, a validator (e.g. a checksum) confirms them, and context words adjust their confidence
scores. Validated emails, IPv4 addresses, long card numbers and international phone numbers are always reported.
Kinds that are prone to false positives must also meet the minimum score.
"""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS, CONTEXT_PENALTY = 0.35, 0.25
# Context words that suggest a non-personal identifier, such as an order number.
_NON_PII_CONTEXT_WORDS = frozenset(
    "build invoice isbn order serial sku tracking version".split()
)
_CARD_WORDS = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_ADDRESS_WORDS = "address adresse client dirección host ip ipv"

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)
_WORD = regex.compile(r"\p{L}+")
_NOT_DIGIT = regex.compile("[^0-9]+")


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _make_digit_validator(
    min_digits: int, max_digits: int, checksum: Callable[[str], bool] = bool
) -> Callable[[str], bool]:
    return lambda match: min_digits <= len(
        digits := _NOT_DIGIT.sub("", match)
    ) <= max_digits and checksum(digits)


def _is_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return sum(map(bool, match.split(":"))) >= 3


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


class Recognizer(NamedTuple):
    """A PII detection rule. `hint` is a cheap per-batch prefilter that must match whenever `pattern` does."""

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context_words: str


# If a match fails at the start of a character run, it fails at every later offset too. (*SKIP) keeps the search linear.
BASE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        hint="@",
        pattern=r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=bool,
        score=0.85,
        context_words="contact correo courriel email kontakt mail",
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        _is_ipv4,
        0.6,
        _ADDRESS_WORDS,
    ),
    Recognizer(
        "card",
        "[0-9 -]{16}",
        "[0-9](?:[ -]?[0-9]++)++",
        _make_digit_validator(16, 19, passes_luhn),
        0.75,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_validator(8, 15),
        0.65,
        _PHONE_WORDS,
    ),
)
EXTRA_RECOGNIZERS = (
    Recognizer(
        kind="iban",
        hint="[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        confirm=passes_mod_97,
        score=0.8,
        context_words="account bank banque compte cuenta iban konto",
    ),
    Recognizer(
        kind="other_card",
        hint="[0-9 -]{13}",
        pattern=r"\b[2-6][0-9]{3}(?:[0-9]{9,15}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|([ -])[0-9]{6}\2[0-9]{4,5})\b",
        confirm=_make_digit_validator(13, 19, passes_luhn),
        score=0.55,
        context_words=_CARD_WORDS,
    ),
    Recognizer(
        kind="ssn",
        hint="[0-9]-[0-9]{2}-[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=_is_social_security_number,
        score=0.4,
        context_words="security social ssn taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        hint="[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![\w-])",
        confirm=_make_digit_validator(9, 12),
        score=0.35,
        context_words=_PHONE_WORDS,
    ),
    Recognizer(
        kind="ipv6",
        hint=":[0-9A-Fa-f]*:",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        confirm=_is_ipv6,
        score=0.6,
        context_words=_ADDRESS_WORDS,
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + EXTRA_RECOGNIZERS
BASE_KINDS = tuple(recognizer.kind for recognizer in BASE_RECOGNIZERS)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def _score(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
    words = set(_WORD.findall(context.lower()))
    if not words.isdisjoint(recognizer.context_words.split()):
        return min(1.0, recognizer.score + CONTEXT_BONUS)
    return (
        recognizer.score
        if words.isdisjoint(_NON_PII_CONTEXT_WORDS)
        else recognizer.score - CONTEXT_PENALTY
    )


def _find_spans(
    text: str, recognizers: list[Recognizer], min_score: float
) -> list[Span]:
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for match in regex.finditer(recognizer.pattern, text):
            if not recognizer.confirm(match[0]):
                continue
            start, end = match.span()
            score = _score(recognizer, text, start, end)
            if recognizer.kind in BASE_KINDS or (
                score >= min_score and not all(covered[start:end])
            ):
                spans.append(Span(recognizer.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return spans


def _spans_by_text(texts: pa.Array, min_score: float) -> Iterator[list[Span]]:
    hint_masks = (
        pc.match_substring_regex(texts, recognizer.hint).to_pylist()
        for recognizer in RECOGNIZERS
    )
    for text, *hint_matches in zip(texts, *hint_masks):
        recognizers = [
            recognizer
            for recognizer, matched in zip(RECOGNIZERS, hint_matches)
            if matched
        ]
        yield _find_spans(text.as_py(), recognizers, min_score) if recognizers else []


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else text


def find_personal_data(
    docs: DataFrame, text_col: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace `pii`, an array of (`kind`, `start`, `end`, `score`) structs in `RECOGNIZERS` order, then by start.

    Offsets are zero-based code point indices with exclusive ends. Matches of each kind are leftmost and
    non-overlapping, and are not retried if validation fails. Non-base matches fully covered by earlier spans are
    dropped. Texts are never truncated, and null or empty texts have no spans. The row count and all other
    columns are unchanged.
    """
    find_pii_udf = F.arrow_udf(
        lambda texts: pa.array(_spans_by_text(texts, min_score), _SPANS_TYPE),
        from_arrow_type(_SPANS_TYPE),
    )
    return docs.withColumn("pii", find_pii_udf(F.col(text_col).cast("string")))


def mask_personal_data(
    docs: DataFrame, text_col: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each PII span with a tag such as `<EMAIL>`, merging overlapping spans and preserving nulls."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, _spans_by_text(texts, min_score))
        return pa.array(
            (_mask_spans(text.as_py(), spans) for text, spans in texts_with_spans),
            pa.string(),
        )

    return docs.withColumn(text_col, mask(F.col(text_col).cast("string")))
