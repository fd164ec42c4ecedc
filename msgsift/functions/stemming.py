"""Porter stemmer, as published in M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980."""

# Suffix replacement rules, grouped by the steps in the paper.
_STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def _cv_pattern(word: str) -> str:
    """Return a word's consonant/vowel pattern: 'toy' is 'cvc' and 'by' is 'cv'."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _ends_with_cvc(word: str) -> bool:
    return _cv_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Replace the longest matching suffix if the stem meets `min_measure`. Shorter suffixes are never tried."""
    suffix = max(filter(word.endswith, rules), key=len, default="")
    base = word.removesuffix(suffix)
    if (
        not suffix
        or _measure(base) < min_measure
        or (suffix == "ion" and not base.endswith(("s", "t")))
    ):
        return word
    return base + rules[suffix]


def _strip_participle_suffix(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    base = word.removesuffix("ed" if word.endswith("ed") else "ing")
    if base == word or "v" not in _cv_pattern(base):
        return word
    if base.endswith(base[-1] * 2) and _cv_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    if base.endswith(("at", "bl", "iz")) or (
        _measure(base) == 1 and _ends_with_cvc(base)
    ):
        return base + "e"
    return base


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Words of one or two characters, placeholders and numbers are unchanged."""
    if len(word) <= 2:
        return word
    word = _strip_participle_suffix(_replace_suffix(word, _STEP_1A, 0))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in ((_STEP_2, 1), (_STEP_3, 1), (_STEP_4, 2)):
        word = _replace_suffix(word, rules, min_measure)
    if word.endswith("e") and _measure(word[:-1]) > (
        1 if _ends_with_cvc(word[:-1]) else 0
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
