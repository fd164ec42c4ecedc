"""Preprocessing modes for cleaned text: lemmatization, stemming, or both."""

import re
from collections.abc import Collection, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsift.config import PREPROCESSING_MODES, validate_choices
from msgsift.functions.cleaning import collapse_spaces
from msgsift.functions.patterns import MORPHOLOGY_TOKEN
from msgsift.functions.stemming import stem
from msgsift.operators.joins import fits_broadcast, join_salted
from msgsift.runtime import materialize, partition_by_key

LEMMA_MODES = frozenset({"lemmatize", "lemma_then_stem"})
STEM_MODES = frozenset({"stem", "lemma_then_stem"})

# Matches the start of a token that contains a letter and is not a placeholder tag.
_WORD = re.compile("[0-9']*[A-Za-z]")


def validate_modes(modes: Collection[str], lemma_forms: DataFrame | None) -> None:
    validate_choices("preprocessing mode", modes, PREPROCESSING_MODES)
    if lemma_forms is None and LEMMA_MODES.intersection(modes):
        raise ValueError(
            "The lemma modes need a dictionary with the columns form and lemma"
        )


def build_lemma_dictionary(lemma_forms: DataFrame) -> DataFrame:
    """Select the shortest `lemma` per `form`, breaking ties lexicographically, and drop identity mappings."""
    shortest_lemma = F.min(F.struct(F.length("lemma"), "lemma"))["lemma"]
    return (
        lemma_forms.groupBy("form")
        .agg(shortest_lemma.alias("lemma"))
        .filter("form <> lemma")
    )


def _tokens(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(MORPHOLOGY_TOKEN), 0)


def _add_message_lemmas(
    cleaned: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    dictionary: DataFrame,
) -> DataFrame:
    """Add `_lemmas`, the entries matching each message's tokens, from a dictionary too large to broadcast."""
    cleaned = partition_by_key(materialize(cleaned), keys)
    tokens = cleaned.select(
        *keys,
        F.explode(F.array_distinct(F.concat(*map(_tokens, columns)))).alias("token"),
    )
    matched = join_salted(
        tokens.withColumn("form", F.lower("token")), dictionary, "form", keys
    )
    lemmas = matched.groupBy(*keys).agg(
        F.collect_list(F.array("form", "lemma")).alias("_lemmas")
    )
    return cleaned.join(lemmas.hint("merge"), list(keys), "left")


def _reduce_batch(
    token_lists: pa.Array, modes: Sequence[str], lemmas: Mapping[str, str]
) -> pa.Array:
    """Normalize each message's tokens and join them with spaces. Each distinct token is processed once per mode."""
    tokens = token_lists.flatten().dictionary_encode()
    offsets = pc.subtract(token_lists.offsets, token_lists.offsets[0])
    distinct_tokens = tokens.dictionary.to_pylist()

    def normalize_texts(mode: str) -> pa.Array:
        forms = {
            token: token.lower() for token in distinct_tokens if _WORD.match(token)
        }
        if mode in LEMMA_MODES:
            forms = {token: lemmas.get(form, form) for token, form in forms.items()}
        if mode in STEM_MODES:
            forms = {token: stem(form.lower()) for token, form in forms.items()}
        normalized = pa.array(
            [forms.get(token, token) for token in distinct_tokens], pa.string()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, normalized.take(tokens.indices)), " "
        )

    return pa.StructArray.from_arrays([normalize_texts(mode) for mode in modes], modes)


def variants(
    cleaned: DataFrame,
    keys: Sequence[str],
    modes: Sequence[str] = PREPROCESSING_MODES,
    lemma_forms: DataFrame | None = None,
    columns: Sequence[str] = ("clean", "clean_ph"),
) -> DataFrame:
    """Return one row per message and `preprocessing_mode`, with that mode applied to `columns`.

    No shuffle is needed unless the dictionary, used only by the lemma modes, is too large to broadcast.
    """
    validate_modes(modes, lemma_forms)
    passthrough_cols = [name for name in cleaned.columns if name not in columns]
    lemma_lookup, row_lemmas = {}, F.array().cast("array<array<string>>")
    if LEMMA_MODES.intersection(modes):
        if fits_broadcast(lemma_forms):
            lemma_lookup = dict(build_lemma_dictionary(lemma_forms).collect())
        else:
            cleaned = _add_message_lemmas(
                cleaned, keys, columns, build_lemma_dictionary(lemma_forms)
            )
            row_lemmas = F.col("_lemmas")
    broadcast_lemmas = (
        cleaned.sparkSession.sparkContext.broadcast(lemma_lookup)
        if lemma_lookup
        else None
    )
    active_modes = sorted(set(modes) - {"none"})

    @F.arrow_udf(f"struct<{', '.join(f'{mode} string' for mode in active_modes)}>")
    def normalize_tokens(token_lists: pa.Array, lemma_pairs: pa.Array) -> pa.Array:
        lemmas = (
            broadcast_lemmas.value
            if broadcast_lemmas
            else dict(lemma_pairs.flatten().to_pylist())
        )
        return _reduce_batch(token_lists, active_modes, lemmas)

    def apply_mode(mode: str, text: str) -> Column:
        return (
            F.col(text)
            if mode == "none"
            else collapse_spaces(normalize_tokens(_tokens(text), row_lemmas)[mode])
        )

    per_mode = [
        F.struct(
            F.lit(mode).alias("preprocessing_mode"),
            *(apply_mode(mode, name).alias(name) for name in columns),
        )
        for mode in modes
    ]
    return cleaned.select(*passthrough_cols, F.inline(F.array(*per_mode)))


def reduce_words(
    cleaned: DataFrame,
    keys: Sequence[str],
    mode: str,
    lemma_forms: DataFrame | None = None,
    columns: Sequence[str] = ("clean", "clean_ph"),
) -> DataFrame:
    """Apply a single preprocessing mode (see `variants`), returning the same columns as the input."""
    return (
        cleaned
        if mode == "none"
        else variants(cleaned, keys, [mode], lemma_forms, columns).select(
            cleaned.columns
        )
    )
