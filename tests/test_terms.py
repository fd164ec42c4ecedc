from functools import cache

import pytest

from msgsift.plans import terms
from tests import brute_force
from tests.support import assert_rows, collect_rows

BLOCKS = ("word", "char")


@cache
def fitted(tables, block):
    """Return the reference term counts for each message and the fitted vocabulary."""
    counts = {
        row["msg_id"]: brute_force.terms(brute_force.cleaned(row["v2"])[1], block)
        for row in tables["corpus_rows"]
    }
    return counts, brute_force.vocabulary(list(counts.values()))


@pytest.mark.parametrize(
    "block, query",
    [("word", terms.word_ngram_counts), ("char", terms.char_ngram_counts)],
)
def test_ngram_counts(spark, tables, block, query):
    counts, vocabulary = fitted(tables, block)
    expected = [
        (key, term, tf)
        for key, term_counts in counts.items()
        for term, tf in term_counts.items()
        if term in vocabulary
    ]
    assert_rows(query(spark, tables.path), expected, 2)


@pytest.mark.parametrize(
    "block, query", [("word", terms.word_tfidf), ("char", terms.char_tfidf)]
)
def test_tfidf_weights(spark, tables, any_room, block, query):
    counts, vocabulary = fitted(tables, block)
    expected = [
        (key, *weight)
        for key, term_counts in counts.items()
        for weight in brute_force.tfidf(term_counts, vocabulary).items()
    ]
    assert_rows(query(spark, tables.path), expected, 2)


def test_vocabulary(spark, tables, any_room):
    expected = [
        (block, term, *entry)
        for block in BLOCKS
        for term, entry in fitted(tables, block)[1].items()
    ]
    assert_rows(terms.ngram_vocabulary(spark, tables.path), expected, 2)


def test_vectors_for_each_vectorizer_mode(spark, tables, any_room):
    def build_vector(key, weightings):
        n_features, entries = 0, {}
        for weighting in weightings:
            for counts, vocabulary in (fitted(tables, block) for block in BLOCKS):
                for term, weight in brute_force.tfidf(counts[key], vocabulary).items():
                    entries[n_features + vocabulary[term][0]] = (
                        weight if weighting == "tfidf" else counts[key][term]
                    )
                n_features += len(vocabulary)
        return n_features, list(entries), list(entries.values())

    modes = {
        "tfidf_word_char": ["tfidf"],
        "count_word_char": ["count"],
        "tfidf_plus_count": ["tfidf", "count"],
    }
    expected = [
        (key, mode, *build_vector(key, modes[mode]))
        for key in fitted(tables, "word")[0]
        for mode in modes
    ]
    assert_rows(terms.vectorizer_mode_vectors(spark, tables.path), expected, 2)


def test_unknown_vectorizer_mode_is_rejected(spark, tables):
    with pytest.raises(ValueError, match="Unknown vectorizer mode 'hashing'"):
        terms.vectorizer_mode_vectors(spark, tables.path, ["hashing"])


def test_tfidf_excludes_stop_words(spark, tables):
    non_null_rows = [
        row
        for row in tables["corpus_rows"]
        if row["v1"] is not None and row["v2"] is not None
    ]
    counts = {
        row["msg_id"]: brute_force.terms(row["v2"], "unigram") for row in non_null_rows
    }
    vocabulary = brute_force.vocabulary(list(counts.values()), least=1)
    for row in tables["stop_words"]:
        vocabulary.pop(row["word"], None)
    expected = [
        (key, *weight)
        for key, term_counts in counts.items()
        for weight in brute_force.tfidf(term_counts, vocabulary).items()
    ]
    assert_rows(terms.stop_word_tfidf(spark, tables.path), expected, 2)


def test_new_messages_use_corpus_vocabulary(spark, tables):
    def compute_tfidf(text, block):
        return brute_force.tfidf(
            brute_force.terms(brute_force.cleaned(text)[1], block),
            fitted(tables, block)[1],
        )

    expected = [
        (key, block, *weight)
        for key, text in tables.inbox_texts().items()
        for block in BLOCKS
        for weight in compute_tfidf(text, block).items()
    ]
    assert_rows(terms.tfidf_new_messages(spark, tables.path), expected, 3)


def test_approx_vocabulary_size_is_within_five_percent(spark, tables):
    texts = {row["v2"] or "" for row in tables["corpus_rows"]}
    exact = {
        "raw_texts": len(texts),
        "clean_texts": len({brute_force.cleaned(text)[1] for text in texts}),
        **{
            f"{block}_terms": len(set().union(*fitted(tables, block)[0].values()))
            for block in BLOCKS
        },
    }
    result = collect_rows(terms.approx_vocabulary_size(spark, tables.path))
    assert {row["measure"]: row["n_distinct"] for row in result} == pytest.approx(
        exact, rel=0.05
    )
    assert [row["n_documents"] for row in result] == [len(tables["corpus_rows"])] * 4
