"""Hand-made signals of a message, as native expressions."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from msgsift.functions.measures import safe_divide
from msgsift.functions.patterns import (
    CURRENCY,
    DIGIT,
    NON_SPACE,
    NON_WORD,
    NUMBER_START,
    PLACEHOLDERS,
    SPACE_CHARS,
    WORD,
    WORD_END,
    WORD_START,
)

# The signals in the order in which they enter a model.
SIGNALS = (
    "char_len",
    "token_len",
    "avg_token_len",
    "placeholder_ratio",
    "num_count",
    "url_count",
    "money_count",
    "phone_count",
    "fraction_count",
    "has_url",
    "has_money",
    "has_phone",
    "uppercase_ratio",
    "all_caps_token_count",
    "punctuation_burst_count",
    "mixed_alnum_count",
    "short_code_count",
    "trigger_word_count",
    "cta_phrase_count",
    "unique_token_ratio",
    "repeated_token_ratio",
    "url_near_start",
    "url_near_end",
    "money_near_end",
    "phone_near_end",
)
STYLE_SIGNALS = SIGNALS[12:17]
LEXICON_SIGNALS = SIGNALS[17:21]
PLACEHOLDER_SIGNALS = tuple(
    name for name in SIGNALS if name not in STYLE_SIGNALS + LEXICON_SIGNALS
)

# Words and calls to action that are typical of spam, and words that open a personal message.
TRIGGER_WORDS = (
    "free",
    "win",
    "winner",
    "claim",
    "urgent",
    "offer",
    "prize",
    "call",
    "txt",
    "text",
    "reply",
    "stop",
    "cash",
    "award",
)
CALLS_TO_ACTION = (
    "call now",
    "click",
    "reply now",
    "text back",
    "claim now",
    "limited time",
    "last chance",
)
GREETINGS = ("hi", "hello", "hey", "dear")

# How many tokens count as the start or the end of a message.
EDGE_TOKENS = 5

_UPPER = r"\p{IsUppercase}"
_LOWER_OR_SPACE = rf"\p{{IsLowercase}}\p{{IsTitlecase}}{SPACE_CHARS}"
_ALL_CAPS_TOKEN = (
    f"(?=[^{_LOWER_OR_SPACE}]{{2}})(?<!{NON_SPACE})"
    f"[^{_UPPER}{_LOWER_OR_SPACE}]*+{_UPPER}[^{_LOWER_OR_SPACE}]*+(?!{NON_SPACE})"
)
_REPEATED_PUNCTUATION = r"([!?$£€])\1++"
_LETTER_AND_DIGIT_WORD = f"{WORD_START}(?={WORD}*?{DIGIT})(?={WORD}*?[A-Za-z]){WORD}++"
_SHORT_CODE = f"{NUMBER_START}{DIGIT}{{4,6}}+{WORD_END}"


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count_occurrences(text: Column, literal: str) -> Column:
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(literal)))
    ) / len(literal.encode())


def _count_characters(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]++", ""))


def placeholder_signals(cleaned: Column, tokens: Column) -> dict[str, Column]:
    """Lengths, and the number and position of tags, from a cleaned text and its `pieces`."""
    n_tokens = F.size(tokens)
    counts = {
        f"{name.lower()}_count": _count_occurrences(cleaned, f"<{name}>")
        for name in PLACEHOLDERS
    }
    opening = F.array_join(F.slice(tokens, 1, EDGE_TOKENS), " ")
    closing = F.array_join(F.slice(F.reverse(tokens), 1, EDGE_TOKENS), " ")
    telling_tags = ("url", "money", "phone")
    return {
        "char_len": F.length(cleaned),
        "token_len": n_tokens,
        "avg_token_len": safe_divide(
            F.length(cleaned) - _count_occurrences(cleaned, " "), n_tokens
        ),
        "placeholder_ratio": safe_divide(
            reduce(operator.add, counts.values()), n_tokens
        ),
        **counts,
        **{f"has_{tag}": cleaned.contains(f"<{tag.upper()}>") for tag in telling_tags},
        "url_near_start": opening.contains("<url>"),
        **{f"{tag}_near_end": closing.contains(f"<{tag}>") for tag in telling_tags},
    }


def style_signals(raw: Column) -> dict[str, Column]:
    """Shouting, punctuation and codes, judged on the text as it was typed."""
    has_digit = raw.rlike(DIGIT)
    return {
        "uppercase_ratio": safe_divide(
            _count_characters(raw, _UPPER), _count_characters(raw, r"\p{L}")
        ),
        "all_caps_token_count": _count_matches(raw, _ALL_CAPS_TOKEN),
        "punctuation_burst_count": _count_matches(raw, _REPEATED_PUNCTUATION),
        "mixed_alnum_count": F.when(
            has_digit, _count_matches(raw, _LETTER_AND_DIGIT_WORD)
        ).otherwise(0),
        "short_code_count": F.when(
            has_digit, _count_matches(raw, _SHORT_CODE)
        ).otherwise(0),
    }


def lexicon_signals(cleaned: Column, tokens: Column) -> dict[str, Column]:
    """Spam wording and word variety, from a cleaned text and its `pieces`."""
    lowered = F.lower(cleaned)
    n_tokens = F.size(tokens)
    n_distinct = F.size(F.array_distinct(tokens))
    padded = F.concat(F.lit(" "), lowered, F.lit(" "))
    return {
        "trigger_word_count": _count_matches(
            padded, f" (?:{'|'.join(TRIGGER_WORDS)})(?= )"
        ),
        "cta_phrase_count": sum(
            lowered.contains(phrase).cast("int") for phrase in CALLS_TO_ACTION
        ),
        "unique_token_ratio": safe_divide(n_distinct, n_tokens),
        "repeated_token_ratio": safe_divide(n_tokens - n_distinct, n_tokens),
    }


def metadata_flags(cleaned: Column) -> dict[str, Column]:
    """Greeting, currency and deadline flags. Only whole words match: 'high' is no greeting."""
    lowered = F.lower(cleaned)
    return {
        "starts_with_greeting": lowered.rlike(
            f"^{NON_WORD}*+(?:{'|'.join(GREETINGS)}){WORD_END}"
        ),
        "has_currency_symbol": lowered.rlike(CURRENCY),
        "has_deadline_language": lowered.rlike(
            f"(?=[tnl]){WORD_START}(?:today|now|last{NON_WORD}++chance){WORD_END}"
        ),
    }
