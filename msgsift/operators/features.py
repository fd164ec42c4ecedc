"""Feature columns, scaling factors and summary statistics for the 25 signals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsift.functions.cleaning import or_empty
from msgsift.functions.signals import (
    SIGNALS,
    lexicon_signals,
    placeholder_signals,
    style_signals,
)
from msgsift.functions.terms import pieces
from msgsift.operators.sketches import (
    MergeableAggregate,
    aggregate_in_two_levels,
    quantile_sketch,
    row_count,
)
from msgsift.runtime import partition_by_key

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_QUARTILE_SKETCH_SIZE = 2_000


def add_signals(
    messages: DataFrame, raw_col: str = "text", clean_ph_col: str = "clean_ph"
) -> DataFrame:
    """Add the `SIGNALS` as double columns, computed independently for each row."""
    cleaned = or_empty(clean_ph_col)
    tokens = F.col("_tokens")
    signals = (
        placeholder_signals(cleaned, tokens)
        | style_signals(or_empty(raw_col))
        | lexicon_signals(cleaned, tokens)
    )
    return (
        messages.withColumn("_tokens", pieces(clean_ph_col))
        .withColumns({name: signals[name].cast("double") for name in SIGNALS})
        .drop("_tokens")
    )


def fit_max_abs_scales(signals: DataFrame) -> list[float]:
    """Return each signal's maximum absolute value, or 1 if it is 0 or the input is empty."""
    max_abs_values = signals.selectExpr(
        *(f"max(abs({name}))" for name in SIGNALS)
    ).first()
    return [value or 1.0 for value in max_abs_values]


def scaled_signals(scales: Sequence[float]) -> list[Column]:
    return [
        (F.col(name) / scale).alias(name)
        for name, scale in zip(SIGNALS, scales, strict=True)
    ]


def _unpivot_signals(per_target: DataFrame) -> DataFrame:
    """Unpivot to one row per target and signal. Aggregating first means only two rows need unpivoting."""
    unpivoted = per_target.unpivot(
        ["target", "n_messages"], list(SIGNALS), "feature", "summary"
    )
    return unpivoted.select("target", "feature", "n_messages", "summary.*")


def signal_profile(signals: DataFrame) -> DataFrame:
    """Compute the mean and maximum absolute value per target and signal."""
    summaries = [
        F.expr(f"struct(avg({name}) AS mean_value, max(abs({name})) AS max_abs) {name}")
        for name in SIGNALS
    ]
    return _unpivot_signals(
        signals.groupBy("target").agg(F.count("*").alias("n_messages"), *summaries)
    )


def approx_signal_quartiles(signals: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quartiles (rank error well under 1%) per target and signal."""

    def summary_struct(min_value: Column, sketch: Column, max_value: Column) -> Column:
        return F.struct(
            min_value.alias("min_value"),
            sketch.alias("sketch"),
            max_value.alias("max_value"),
        )

    def build_aggregate(signal: str) -> MergeableAggregate:
        sketch, merge = quantile_sketch(signal, _QUARTILE_SKETCH_SIZE)
        return MergeableAggregate(
            summary_struct(F.min(signal), sketch, F.max(signal)),
            lambda col: summary_struct(
                F.min(f"{col}.min_value"),
                merge(f"{col}.sketch"),
                F.max(f"{col}.max_value"),
            ),
        )

    aggregates = {"n_messages": row_count()} | {
        name: build_aggregate(name) for name in SIGNALS
    }
    quartiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
        for name, q in _QUARTILES.items()
    ]
    per_signal = _unpivot_signals(
        aggregate_in_two_levels(signals, "target", aggregates)
    )
    return per_signal.select(
        "target", "feature", "n_messages", "min_value", *quartiles, "max_value"
    )


def rare_token_counts(cleaned: DataFrame, key: str) -> DataFrame:
    """Count each message's tokens (`n_tokens`) and occurrences of rare tokens (`n_rare`).

    A token is rare if it appears in at most two messages, so the min and max key per token identify those
    messages without a join back on the token. Reads `cleaned` twice, so materialize it first.
    """
    occurrences = partition_by_key(cleaned, [key]).select(
        key, F.explode(pieces("clean_ph")).alias("token")
    )
    counts = occurrences.groupBy(key, "token").agg(F.count("*").alias("n_rare"))
    postings = F.array(
        F.struct(F.min(key).alias(key), F.min_by("n_rare", key).alias("n_rare")),
        F.struct(F.max(key).alias(key), F.max_by("n_rare", key).alias("n_rare")),
    )
    rare = counts.groupBy("token").agg(
        F.when(F.count("*") <= 2, F.array_distinct(postings)).alias("holders")
    )
    per_message = (
        rare.select(F.inline("holders"))
        .groupBy(key)
        .agg(F.sum("n_rare").alias("n_rare"))
    )
    totals = cleaned.select(key, F.size(pieces("clean_ph")).alias("n_tokens"))
    return totals.join(per_message.hint("merge"), key, "left").withColumn(
        "n_rare", F.zeroifnull("n_rare").cast("int")
    )
