"""Tokens and n-grams. Look-ahead patterns cut them in generated code and in time linear in the text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from msgsift.functions import patterns
from msgsift.functions.cleaning import or_empty

CHAR_NGRAM_LENGTHS = (3, 4, 5)


def pieces(text: Column | str) -> Column:
    """The lower-cased, non-empty pieces between spaces; punctuation stays attached."""
    return F.array_remove(F.split(F.lower(or_empty(text)), " "), "")


def words(text: Column | str) -> Column:
    """Lower-cased runs of two or more letters, numbers or underscores."""
    return F.regexp_extract_all(
        F.lower(or_empty(text)), F.lit(patterns.WORD + "{2,}+"), 0
    )


def words_and_pairs(text: Column | str) -> Column:
    """`words`, followed by each pair of successive words."""
    singles = words(text)
    pairs = F.regexp_extract_all(
        F.array_join(singles, " "), F.lit(r"\G(?=([^ ]++ [^ ]++))[^ ]++ "), 1
    )
    return F.concat(singles, pairs)


def char_ngrams(text: Column | str) -> Column:
    """Every window of 3, 4 and 5 code points over each piece padded with one space on both sides.

    These are exactly the windows over the padded text that have no space except at their ends.
    """
    padded = F.concat(F.lit(" "), F.lower(or_empty(text)), F.lit(" "))
    windows = [f"(?s)(?=(.{'[^ ]' * (length - 2)}.))." for length in CHAR_NGRAM_LENGTHS]
    return F.concat(
        *(F.regexp_extract_all(padded, F.lit(window), 1) for window in windows)
    )


def piece_ngrams(piece: str) -> list[str]:
    """The `char_ngrams` of one of a text's `pieces`."""
    padded = f" {piece} "
    return [
        padded[end - length : end]
        for length in CHAR_NGRAM_LENGTHS
        for end in range(length, len(padded) + 1)
    ]


# Vocabulary blocks, and how each cuts a text into terms.
ANALYZERS = {
    "word": words_and_pairs,
    "char": char_ngrams,
    "unigram": words,
    "piece": pieces,
}
