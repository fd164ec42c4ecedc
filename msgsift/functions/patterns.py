"""Regular expressions in Java syntax.

All patterns follow two rules. Character classes are explicit, because Java's built-in word class includes
combining marks and excludes numbers such as ¼. Repeated groups are possessive or fixed-width, so
messages of any length can be matched without deep recursion.
"""

# Java lookbehind uses whole code points only if the pattern itself contains a character above U+FFFF.
# This character is a digit, so adding it does not change the character classes that use it.
_WIDE_DIGIT = "\N{MATHEMATICAL BOLD DIGIT ZERO}"

# Unicode White_Space plus the four information separators U+001C to U+001F. Ranges are avoided because
# Java checks individual Latin-1 characters in a single lookup but tests ranges one by one.
SPACE_CHARS = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
WORD_CHARS = r"\p{L}\p{N}_"

SPACE = f"[{SPACE_CHARS}]"
NON_SPACE = f"[^{SPACE_CHARS}]"
WORD = f"[{WORD_CHARS}]"
NON_WORD = f"[^{WORD_CHARS}]"
WORD_START = f"(?<![{WORD_CHARS}{_WIDE_DIGIT}])"
WORD_END = f"(?!{WORD})"
DIGIT = r"\p{Nd}"
NUMBER_START = f"(?={DIGIT}){WORD_START}"
CURRENCY = "[£$€]"

# Mis-decoded pound signs and other artifacts of decoding with the wrong charset.
BROKEN_POUND_SIGNS = ("å£", "â£", "Ì¼")
MOJIBAKE = "|".join((*BROKEN_POUND_SIGNS, "Ã", "Â", "\N{REPLACEMENT CHARACTER}"))

URL = rf"(?iu:https?://|www\.){NON_SPACE}++"
MONEY = rf"{CURRENCY}{SPACE}*+{DIGIT}{{1,3}}+(?:,{DIGIT}{{3}})*+(?:\.{DIGIT}++)?"
# Seven or more digits, in groups separated by a single space or hyphen. A trailing group directly followed
# by a word character is not part of the number.
PHONE = (
    rf"{NUMBER_START}(?={DIGIT}(?:[{SPACE_CHARS}-]?{DIGIT}){{6}}{DIGIT}*+{WORD_END})"
    rf"{DIGIT}++(?:[{SPACE_CHARS}-]{DIGIT}++{WORD_END})*+"
)
FRACTION = (
    rf"(?={DIGIT})(?<![{DIGIT}{_WIDE_DIGIT}]){DIGIT}++{SPACE}*+[⁄/]{SPACE}*+{DIGIT}++"
)
NUMBER = rf"{NUMBER_START}(?:{DIGIT}{{1,3}}(?:,{DIGIT}{{3}})+|{DIGIT}++)(?:\.{DIGIT}++)?{WORD_END}"

# Placeholder names and their patterns, in the order they are applied.
PLACEHOLDERS = {
    "URL": URL,
    "MONEY": MONEY,
    "PHONE": PHONE,
    "FRACTION": FRACTION,
    "NUM": NUMBER,
}

# The character before each boundary between an ASCII letter and a digit.
BEFORE_LETTER_DIGIT_BOUNDARY = f"[A-Za-z](?={DIGIT})|{DIGIT}(?=[A-Za-z])"

# A tag such as <URL>, an ASCII word with at most one internal apostrophe, or a single punctuation mark.
MORPHOLOGY_TOKEN = (
    f"<[^>]++>|[A-Za-z0-9]++(?:'[A-Za-z0-9]++)?|[^{SPACE_CHARS}{WORD_CHARS}]"
)
