"""Slow, straightforward reference implementations that share no code with the library."""

import html
import math
import re
import unicodedata
from collections import Counter
from functools import cache, reduce
from itertools import groupby, pairwise

import numpy as np

# The placeholder patterns in their plain, backtracking form.
PATTERNS = {
    "URL": r"(?i)(https?://|www\.)\S+",
    "MONEY": r"[£$€]\s*\d{1,3}(,\d{3})*(\.\d+)?",
    "PHONE": r"(?<!\w)\d([\s-]?\d){6,}(?!\w)",
    "FRACTION": r"\d+\s*[⁄/]\s*\d+",
    "NUM": r"\b(\d{1,3}(,\d{3})+|\d+)(\.\d+)?\b",
}


@cache
def cleaned(text: str | None, split_digits: bool = False) -> tuple[str, str]:
    """Return the cleaned text without and with placeholders."""
    text = reduce(
        lambda text, mojibake: text.replace(mojibake, "£"),
        ["å£", "â£", "Ì¼"],
        text or "",
    )
    text = unicodedata.normalize("NFKC", html.unescape(text))
    if split_digits:
        text = re.sub(r"(?<=[A-Za-z])(?=\d)|(?<=\d)(?=[A-Za-z])", " ", text)
    tagged = reduce(
        lambda text, name: re.sub(PATTERNS[name], f" <{name}> ", text), PATTERNS, text
    )
    return " ".join(text.split()), " ".join(tagged.split())


def merged(row: dict) -> str:
    return " ".join(row[name] or "" for name in ("v2", "c2", "c3", "c4"))


def reduce_text(text: str, normalize) -> str:
    def reduce_token(match: re.Match) -> str:
        return (
            normalize(match[0].lower())
            if match[0][0] != "<" and re.search("[A-Za-z]", match[0])
            else match[0]
        )

    return " ".join(
        " ".join(
            map(
                reduce_token,
                re.finditer(r"<[^>]+>|[A-Za-z0-9]+('[A-Za-z0-9]+)?|[^\w\s]", text),
            )
        ).split()
    )


@cache
def signals(text: str | None, tagged: str | None = None) -> dict[str, float]:
    raw = text or ""
    tagged = cleaned(text)[1] if tagged is None else tagged
    tokens = tagged.lower().split()
    words = re.findall(r"\w+", raw)
    per_token = 1 / len(tokens) if tokens else 0
    tags = Counter(re.findall("<(NUM|URL|MONEY|PHONE|FRACTION)>", tagged))
    letters = [char for char in raw if unicodedata.category(char)[0] == "L"]
    trigger_words = "free win winner claim urgent offer prize call txt text reply stop cash award".split()
    cta_phrases = (
        "call now,click,reply now,text back,claim now,limited time,last chance".split(
            ","
        )
    )
    features = {
        "char_len": len(tagged),
        "token_len": len(tokens),
        "avg_token_len": len(tagged.replace(" ", "")) * per_token,
        "placeholder_ratio": tags.total() * per_token,
        **{
            f"{tag}_count": tags[tag.upper()]
            for tag in ("num", "url", "money", "phone", "fraction")
        },
        **{f"has_{tag}": tag.upper() in tags for tag in ("url", "money", "phone")},
        "uppercase_ratio": (
            len(list(filter(str.isupper, raw))) / len(letters) if letters else 0
        ),
        "all_caps_token_count": len(
            list(filter(str.isupper, re.findall(r"\S\S+", raw)))
        ),
        "punctuation_burst_count": sum(
            char in "!?$£€" and len(list(run)) > 1 for char, run in groupby(raw)
        ),
        "mixed_alnum_count": sum(
            bool(re.search("[A-Za-z]", word) and re.search(r"\d", word))
            for word in words
        ),
        "short_code_count": sum(
            word.isdecimal() and 4 <= len(word) <= 6 for word in words
        ),
        "trigger_word_count": sum(map(tokens.count, trigger_words)),
        "cta_phrase_count": sum(map(tagged.lower().__contains__, cta_phrases)),
        "unique_token_ratio": len(set(tokens)) * per_token,
        "repeated_token_ratio": (len(tokens) - len(set(tokens))) * per_token,
        "url_near_start": any("<url>" in token for token in tokens[:5]),
        **{
            f"{tag}_near_end": any(f"<{tag}>" in token for token in tokens[-5:])
            for tag in ("url", "money", "phone")
        },
    }
    return {name: float(value) for name, value in features.items()}


def terms(text: str, block: str) -> Counter:
    if block == "char":
        padded = [f" {token} " for token in text.lower().split()]
        return Counter(
            token[i : i + n]
            for token in padded
            for n in (3, 4, 5)
            for i in range(len(token) - n + 1)
        )
    words = re.findall(r"\w\w+", text.lower())
    return Counter(
        words + ([] if block == "unigram" else list(map(" ".join, pairwise(words))))
    )


def vocabulary(
    counts: list[Counter], least: int = 2
) -> dict[str, tuple[int, int, float]]:
    """Map each term that occurs in `least` or more documents to its index, document frequency and IDF."""
    doc_freq = Counter(term for doc_counts in counts for term in doc_counts)
    vocab = sorted(term for term in doc_freq if doc_freq[term] >= least)
    return {
        term: (
            i,
            doc_freq[term],
            math.log((1 + len(counts)) / (1 + doc_freq[term])) + 1,
        )
        for i, term in enumerate(vocab)
    }


def tfidf(counts: Counter, vocab: dict) -> dict[str, float]:
    weights = {
        term: count * vocab[term][2]
        for term, count in sorted(counts.items())
        if term in vocab
    }
    norm = math.hypot(*weights.values())
    return {term: weight / norm for term, weight in weights.items()}


def term_matrix(texts: list[str], blocks=("word", "char")) -> np.ndarray:
    matrices = []
    for block in blocks:
        counts = [terms(text, block) for text in texts]
        vocab = vocabulary(counts)
        matrices.append(np.zeros((len(texts), len(vocab))))
        for row, doc_counts in zip(matrices[-1], counts):
            for term, weight in tfidf(doc_counts, vocab).items():
                row[vocab[term][0]] = weight
    return np.hstack(matrices)


def singular_values(matrix: np.ndarray, count: int) -> np.ndarray:
    eigenvalues = np.linalg.eigvalsh(matrix @ matrix.T)[::-1].clip(0)
    return np.sqrt(np.pad(eigenvalues, (0, count))[:count])


def logistic_objective(
    features: np.ndarray, is_spam: np.ndarray, weights: np.ndarray, solution: np.ndarray
) -> float:
    """Return the weighted, L2-regularized logistic loss. The last element of `solution` is the intercept."""
    margins = features @ solution[:-1] + solution[-1]
    return (
        weights @ (np.logaddexp(0, margins) - is_spam * margins)
        + solution[:-1] @ solution[:-1] / 2
    )


def logistic_minimum(
    features: np.ndarray, is_spam: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.ones(features.shape[1]), 0)
    solution = np.zeros(len(penalty))
    for _ in range(12):
        scores = 1 / (1 + np.exp(-design @ solution))
        hessian = (design.T * (weights * scores * (1 - scores))) @ design + np.diag(
            penalty
        )
        solution -= np.linalg.solve(
            hessian, design.T @ (weights * (scores - is_spam)) + penalty * solution
        )
    return solution


def balanced_weights(is_spam: np.ndarray) -> np.ndarray:
    return (
        len(is_spam)
        / 2
        / np.where(is_spam, is_spam.sum(), len(is_spam) - is_spam.sum())
    )


def parse_csv_records(content: bytes) -> list[list[str]]:
    """Parse CSV character by character. A carriage return ends a line only when followed by a line feed."""
    records = []
    fields = []
    raw_field = ""
    in_quotes = False
    for char in re.findall(r"(?s)\r\n|.", content.decode("latin-1")) + ["\n"]:
        if not in_quotes and char in (",", "\n", "\r\n"):
            if char == "," or fields or raw_field:
                fields.append(
                    raw_field[1:-1].replace('""', '"')
                    if raw_field.startswith('"')
                    else raw_field
                )
            if char != "," and fields:
                records.append(fields)
                fields = []
            raw_field = ""
        else:
            raw_field += char
            in_quotes ^= char == '"' and raw_field[0] == '"'
    return records
