"""Tests for engineered features. All sample messages are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from msgsift.operators.features import add_signals, fit_max_abs_scales
from msgsift.operators.preprocessing import add_clean_columns
from msgsift.plans import features
from tests import brute_force, odd_rows
from tests.support import assert_rows, collect_rows

FEATURE_NAMES = list(brute_force.signals(""))


def group_features_by_target(tables):
    for target in ("ham", "spam"):
        feature_rows = [
            brute_force.signals(row["v2"])
            for row in tables["corpus_rows"]
            if row["v1"] == target
        ]
        for name in FEATURE_NAMES:
            yield target, name, np.array(
                [feature_row[name] for feature_row in feature_rows]
            )


def test_dense_features_match_reference_values_and_column_order(spark, tables):
    result = features.dense_features(spark, tables.path)
    assert result.columns == ["msg_id", "target", *FEATURE_NAMES]
    assert_rows(
        result,
        [
            (row["msg_id"], row["v1"], *brute_force.signals(row["v2"]).values())
            for row in tables["corpus_rows"]
        ],
    )


@pytest.mark.parametrize(
    "query, count",
    [
        (features.placeholder_features, 16),
        (features.style_features, 5),
        (features.lexicon_features, 4),
    ],
)
def test_feature_groups_match_reference(spark, tables, query, count):
    result = query(spark, tables.path)
    feature_cols = result.columns[1:]
    assert len(feature_cols) == count
    assert_rows(
        result,
        [
            (row["msg_id"], *map(brute_force.signals(row["v2"]).get, feature_cols))
            for row in tables["corpus_rows"]
        ],
    )


def test_features_match_reference_on_fuzzed_text(spark):
    texts = set(odd_rows.generate_fuzz_texts(20_000, seed=8))
    result = add_signals(
        add_clean_columns(
            spark.createDataFrame([[text] for text in texts], "text string")
        )
    )
    assert_rows(
        result.select("text", *FEATURE_NAMES),
        [(text, *brute_force.signals(text).values()) for text in texts],
    )


def test_supports_custom_text_columns(spark):
    raw = "GET £900 NOW!!! send GO55 to 81234"
    tagged = "GET  <MONEY> NOW !!! send GO55 to <PHONE>"
    result = add_signals(
        spark.createDataFrame(
            [(raw, tagged), (None, None)], "typed string, tagged string"
        ),
        "typed",
        "tagged",
    )
    assert_rows(
        result.drop("tagged"),
        [(raw, *brute_force.signals(raw, tagged).values()), (None, *[0] * 25)],
    )


def test_feature_profile_matches_reference(spark, tables):
    expected = [
        (target, name, len(values), values.mean(), values.max())
        for target, name, values in group_features_by_target(tables)
    ]
    assert_rows(features.dense_feature_profile(spark, tables.path), expected, 2)


def test_quartile_rank_error_is_within_one_percent(spark, tables):
    result = {
        (row["target"], row["feature"]): row
        for row in collect_rows(features.approx_feature_quartiles(spark, tables.path))
    }
    assert len(result) == 50
    for target, name, values in group_features_by_target(tables):
        row, n = result[target, name], len(values)
        assert [row["n_messages"], row["min_value"], row["max_value"]] == pytest.approx(
            [n, values.min(), values.max()]
        )
        for probability, quartile in (
            (0.25, row["q1"]),
            (0.5, row["median"]),
            (0.75, row["q3"]),
        ):
            assert np.isclose(values, quartile).any()
            assert (values < quartile - 1e-12).sum() <= (probability + 0.01) * n + 1
            assert (values <= quartile + 1e-12).sum() >= (probability - 0.01) * n - 1


def test_new_messages_use_scales_fitted_on_corpus(spark, tables):
    scales = np.max(
        [list(brute_force.signals(row["v2"]).values()) for row in tables.labelled()],
        axis=0,
    )
    scales[scales == 0] = 1
    expected = [
        (inbox_id, *(list(brute_force.signals(text).values()) / scales))
        for inbox_id, text in tables.inbox_texts().items()
    ]
    assert_rows(features.dense_features_scaled(spark, tables.path), expected)


@pytest.mark.parametrize("rows", [[], [("", "")]])
def test_scales_default_to_one_for_empty_input(spark, rows):
    assert (
        fit_max_abs_scales(
            add_signals(spark.createDataFrame(rows, "text string, clean_ph string"))
        )
        == [1] * 25
    )


def test_rare_token_counts(spark, tables):
    tokens_by_id = {
        row["msg_id"]: brute_force.cleaned(row["v2"])[1].lower().split()
        for row in tables["corpus_rows"]
    }
    doc_freq = Counter(
        token for tokens in tokens_by_id.values() for token in set(tokens)
    )
    expected = [
        (msg_id, len(tokens), sum(doc_freq[token] <= 2 for token in tokens))
        for msg_id, tokens in tokens_by_id.items()
    ]
    assert_rows(features.rare_token_counts(spark, tables.path), expected)


def test_metadata_flags(spark, tables):
    def compute_flags(text):
        words = re.findall(r"\w+", text)
        has_deadline = bool({"today", "now"} & set(words)) or ("last", "chance") in zip(
            words, words[1:]
        )
        return (
            words[:1] in (["hi"], ["hello"], ["hey"], ["dear"]),
            bool(set("£$€") & set(text)),
            has_deadline,
        )

    expected = [
        (row["msg_id"], *compute_flags(brute_force.cleaned(row["v2"])[0].lower()))
        for row in tables["corpus_rows"]
    ]
    assert_rows(features.metadata_flags(spark, tables.path), expected)
