"""Test text cleaning, placeholders, stemming and lemmatization. Mojibake samples and phone numbers are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from msgsift.functions.stemming import stem
from msgsift.operators.morphology import reduce_words
from msgsift.operators.preprocessing import add_clean_columns, add_split_clean_columns
from msgsift.plans import corpus, text
from msgsift.sources.sinks import read_published
from tests import brute_force, odd_rows
from tests.support import assert_rows

# Words from Porter's paper, with their stems after all five steps.
STEMS = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
    motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall
    hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit
    rational:ration valenci:valenc hesitanci:hesit digitizer:digit conformabli:conform radicalli:radic
    differentli:differ vileli:vile analogousli:analog vietnamization:vietnam predication:predic operator:oper
    feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous formaliti:formal sensitiviti:sensit
    sensibiliti:sensibl triplicate:triplic formative:form formalize:formal electriciti:electr electrical:electr
    hopeful:hope goodness:good revival:reviv allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop
    adjustable:adjust defensible:defens irritant:irrit replacement:replac adjustment:adjust dependent:depend
    adoption:adopt homologou:homolog communism:commun activate:activ angulariti:angular homologous:homolog
    effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas controll:control roll:roll
    generalizations:gener oscillators:oscil
"""


def test_stemmer_matches_porter_paper_examples():
    expected = dict(pair.split(":") for pair in STEMS.split())
    assert {word: stem(word) for word in expected} == expected


def test_stemmer_omits_later_porter_extensions():
    words = [
        "today",
        "technology",
        "possibly",
        "dying",
        "is",
        "ies",
        "element",
        "opinion",
        "it's",
        "a11ed",
        "<URL>",
    ]
    stems = [
        "todai",
        "technologi",
        "possibli",
        "dy",
        "is",
        "i",
        "element",
        "opinion",
        "it'",
        "a1",
        "<URL>",
    ]
    assert list(map(stem, words)) == stems


def test_placeholder_substitution_examples(spark):
    examples = {
        "WIN £1000 now": "WIN <MONEY> <NUM> now",
        "£50 cash, $1,234.50 or €99": "<MONEY> cash, <MONEY> or <MONEY>",
        "See you at 5pm, code WIN100": "See you at 5pm, code WIN100",
        "call 07700900123 now": "call <PHONE> now",
        "1 234-567 89abc": "<PHONE> 89abc",
        "x WWW.foo.test y HTTPS://a.test/c?d=1": "x <URL> y <URL>",
        "é1234567 été 1234567é": "é1234567 été 1234567é",
        "½ of Ì¼5 &amp;amp; &pound5": "<FRACTION> of <MONEY> &amp; <MONEY>",
        "&#" + "0" * 5_000 + "65;&#" + "9" * 5_000: "A\N{REPLACEMENT CHARACTER}",
    }
    messages = spark.createDataFrame([[example] for example in examples], "text string")
    assert_rows(add_clean_columns(messages).drop("clean"), examples.items())


def test_patterns_match_backtracking_equivalents_on_fuzzed_text(spark):
    texts = set(odd_rows.generate_fuzz_texts(30_000, seed=7))
    messages = add_split_clean_columns(
        add_clean_columns(
            spark.createDataFrame([[raw_text] for raw_text in texts], "text string")
        )
    )
    assert_rows(
        messages,
        [
            (
                raw_text,
                *brute_force.cleaned(raw_text),
                *brute_force.cleaned(raw_text, True),
            )
            for raw_text in texts
        ],
    )


def test_clean_columns(spark, tables):
    expected = [
        (row["msg_id"], *brute_force.cleaned(row["v2"]))
        for row in tables["corpus_rows"]
    ]
    assert_rows(text.clean_columns(spark, tables.path), expected)
    assert_rows(text.normalize_text(spark, tables.path), [row[:2] for row in expected])


def test_clean_columns_split_alnum(spark, tables):
    expected = [
        (row["msg_id"], *brute_force.cleaned(brute_force.merged(row), True))
        for row in tables["corpus_rows"]
    ]
    assert_rows(text.clean_columns_split_alnum(spark, tables.path), expected)


def test_pattern_counts(spark, tables):
    counts = {
        raw_text: [
            len(re.findall(pattern, raw_text or ""))
            for pattern in brute_force.PATTERNS.values()
        ]
        for raw_text in {row["v2"] for row in tables["corpus_rows"]}
    }
    expected = [(row["msg_id"], *counts[row["v2"]]) for row in tables["corpus_rows"]]
    assert_rows(text.pattern_counts(spark, tables.path), expected)


def expected_variants(tables, mode):
    lemmas = {}
    for entry in sorted(
        tables["lemma_forms"], key=lambda entry: (len(entry["lemma"]), entry["lemma"])
    ):
        lemmas.setdefault(entry["form"], entry["lemma"])
    normalize_word = {
        "lemmatize": lambda word: lemmas.get(word, word),
        "stem": stem,
        "lemma_then_stem": lambda word: stem(lemmas.get(word, word).lower()),
    }.get(mode)
    for row in tables["corpus_rows"]:
        yield row, [
            brute_force.reduce_text(form, normalize_word) if normalize_word else form
            for form in brute_force.cleaned(row["v2"])
        ]


def test_lemmatized_text(spark, tables, any_room):
    expected = [
        (row["msg_id"], *forms) for row, forms in expected_variants(tables, "lemmatize")
    ]
    assert_rows(text.lemmatized_text(spark, tables.path), expected)


def test_stemmed_text(spark, tables):
    expected = [
        (row["msg_id"], *forms) for row, forms in expected_variants(tables, "stem")
    ]
    assert_rows(text.stemmed_text(spark, tables.path), expected)


def test_variants_are_written_partitioned_by_mode(spark, tables, tmp_path):
    modes = ("none", "lemmatize", "stem", "lemma_then_stem")
    expected = [
        (row["msg_id"], mode, row["v1"], *forms)
        for mode in modes
        for row, forms in expected_variants(tables, mode)
    ]
    assert_rows(
        text.preprocessing_variants(spark, tables.path, str(tmp_path)), expected, 2
    )
    stemmed_df = read_published(spark, f"{tmp_path}/variants").filter(
        "preprocessing_mode = 'stem'"
    )
    assert all(
        "preprocessing_mode=stem" in path
        for path, in stemmed_df.select(F.input_file_name()).distinct().collect()
    )


def test_unknown_mode_and_missing_dictionary_are_rejected(spark, tables):
    with pytest.raises(ValueError, match="Unknown preprocessing mode 'Stem'"):
        text.preprocessing_variants(spark, tables.path, modes=["none", "Stem"])
    with pytest.raises(ValueError, match="dictionary"):
        reduce_words(text.clean_columns(spark, tables.path), ["msg_id"], "lemmatize")


def test_text_audit(spark, tables):
    texts = list(map(brute_force.merged, tables["corpus_rows"]))
    mojibake = "å£|â£|Ì¼|Ã|Â|\N{REPLACEMENT CHARACTER}"
    patterns = [
        mojibake,
        brute_force.PATTERNS["URL"],
        "[£$€]",
        brute_force.PATTERNS["PHONE"],
    ]
    counts = [
        sum(bool(re.search(pattern, raw_text)) for raw_text in texts)
        for pattern in patterns
    ]
    counts += [
        sum(
            brute_force.cleaned(raw_text, True)[form_index] != raw_text
            for raw_text in texts
        )
        for form_index in (0, 1)
    ]
    assert_rows(
        corpus.text_audit(spark, tables.path),
        [(len(texts), *(100 * count / len(texts) for count in counts))],
    )


def test_cleaned_corpus_and_quality_reports(spark, tables, tmp_path):
    rows_by_text = {}
    for row in tables["corpus_rows"]:
        rows_by_text.setdefault(brute_force.merged(row), []).append(
            (row["msg_id"], row["v1"] or "")
        )
    expected = [
        (*min(rows), raw_text, *brute_force.cleaned(raw_text, True))
        for raw_text, rows in rows_by_text.items()
        if raw_text.strip() and len({target for _, target in rows}) == 1
    ]
    assert_rows(
        corpus.inspect_and_clean_corpus(spark, tables.path, str(tmp_path)), expected
    )

    n_blank = sum(
        len(rows) for raw_text, rows in rows_by_text.items() if not raw_text.strip()
    )
    assert read_published(spark, f"{tmp_path}/quarantined_blanks").count() == n_blank
    assert (
        read_published(spark, f"{tmp_path}/quality_summary").first().n_blank == n_blank
    )
    assert_rows(
        read_published(spark, f"{tmp_path}/text_audit"),
        corpus.text_audit(spark, tables.path).collect(),
    )


def test_error_lists_missing_raw_columns(spark, tmp_path):
    spark.sql("SELECT 1 AS msg_id, 'ham' AS v1, 'hi' AS v2, '' AS c3").write.parquet(
        f"{tmp_path}/corpus_rows.parquet"
    )
    with pytest.raises(ValueError, match="c2, c4"):
        corpus.inspect_and_clean_corpus(spark, str(tmp_path))
