"""Weighted SimHash fingerprints, and the search for all that lie within a Hamming radius. All of it is SQL.

The search is that of Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007). Of b blocks,
r differing bits leave b - r untouched, so there is one table for each choice of b - r leading blocks. Masking the
other blocks gives the buckets that sorting the permuted fingerprints would.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsift.llm.frames import (
    bind,
    join_groups,
    tokenize_words,
    text_or_empty,
    unique_column_name,
)
from msgsift.llm.hamming import (
    BITS,
    MAX_WEIGHT,
    TILE,
    majority_bits,
    segment_masks,
    assign_tiles,
)
from msgsift.runtime import materialize

RADIUS = 3
# With a radius of 3 this makes 20 tables, whose keys have 31 to 33 bits.
LEADING_BLOCKS = 3
BUCKET_CAPACITY = 256


def _weighted_terms(ordered: Column) -> Column:
    """The `hash` and `weight` of each run of equal words in a sorted array."""
    places = F.sequence(F.lit(0), F.size(ordered))
    borders = F.filter(
        places,
        lambda place: ~F.get(ordered, place).eqNullSafe(F.get(ordered, place - 1)),
    )

    def ballot(start: Column, end: Column) -> Column:
        weight = F.least(
            F.rint(F.length(ordered[start]) * (1 + F.ln(end - start))),
            F.lit(MAX_WEIGHT),
        )
        return F.struct(
            F.xxhash64(ordered[start]).alias("hash"),
            weight.cast("bigint").alias("weight"),
        )

    def between(borders: Column) -> Column:
        starts = F.slice(borders, 1, F.greatest(F.size(borders) - 1, F.lit(0)))
        return F.transform(starts, lambda start, run: ballot(start, borders[run + 1]))

    return bind(borders, between)


def fingerprint(text_col: str) -> Column:
    """A long whose bits are those on which the text's words, voting plus or minus their weight, sum above 0.

    A word that occurs n times weighs its length times 1 + ln n. Length stands in for rarity, so a fingerprint
    depends on no other document. Case, punctuation and order do not count. Texts of any length vote whole; null
    and wordless ones give 0.
    """
    return majority_bits(
        bind(F.sort_array(tokenize_words(text_or_empty(text_col))), _weighted_terms),
        weighted=True,
    )


def hamming_distance(one: Column, other: Column) -> Column:
    return F.bit_count(one.bitwiseXOR(other))


def hamming_similarity(one: Column, other: Column) -> Column:
    """The share of equal bits: 1 for equal texts, about a half for texts with no word in common."""
    return 1 - hamming_distance(one, other) / BITS


def _neighbour_lists(distinct: DataFrame, radius: int, capacity: int) -> DataFrame:
    """A `fingerprint` with an array of the rows `near` to it, once for each tile in which it finds some."""
    if radius < 0:
        raise ValueError(f"The radius cannot be {radius}")
    masks = [
        sum(blocks)
        for blocks in combinations(
            segment_masks(radius + LEADING_BLOCKS), LEADING_BLOCKS
        )
    ]

    def is_reported_here(one: Column, other: Column) -> Column:
        """Of the tables and tiles in which a pair meets, only one reports it."""
        differing = one["fingerprint"].bitwiseXOR(other["fingerprint"])
        agreeing = (
            F.when(differing.bitwiseAND(mask) == 0, table)
            for table, mask in enumerate(masks)
        )
        in_their_tile = (one["part"] != other["part"]) | (
            F.col("low_part") == F.col("high_part")
        )
        return (
            F.bit_count(differing).between(1, radius)
            & in_their_tile
            & (F.coalesce(*agreeing) == F.col("table"))
        )

    def with_neighbours(one: Column) -> Column:
        near = F.filter("members", lambda other: is_reported_here(one, other))
        return F.struct(one["fingerprint"].alias("fingerprint"), near.alias("near"))

    members = F.collect_list(F.struct(*distinct.columns, "part")).alias("members")
    shared = (
        assign_tiles(distinct, masks, capacity)
        .repartition(*TILE)
        .groupBy(*TILE)
        .agg(members)
    )
    found = F.filter(
        F.transform("members", with_neighbours), lambda one: F.size(one["near"]) > 0
    )
    return shared.filter(F.size("members") > 1).select(F.inline(found))


def find_near_fingerprint_pairs(
    fingerprinted: DataFrame, radius: int = RADIUS, capacity: int = BUCKET_CAPACITY
) -> DataFrame:
    """Every link between two different values of `fingerprint`, once: the lesser, the `other`, their `distance`."""
    distinct = materialize(fingerprinted.select("fingerprint").dropna().distinct())
    one, other = F.col("fingerprint"), F.col("other")
    links = _neighbour_lists(distinct, radius, capacity).select(
        one, F.explode("near.fingerprint").alias("other")
    )
    return links.filter(one < other).withColumn(
        "distance", hamming_distance(one, other)
    )


def add_neighbours(
    fingerprinted: DataFrame,
    id_col: str = "doc_id",
    radius: int = RADIUS,
    capacity: int = BUCKET_CAPACITY,
) -> DataFrame:
    """Add `n_near`, the number of other rows within the radius, and `first_near_id`, the least id there or its own.

    Both replace columns of those names, and other columns are carried, so leave out the texts. A null
    `fingerprint` becomes 0, that of a null text. Repeated rows stay and count as each other's neighbours. Null
    ids count, but are never the least. No rows give no rows.
    """
    rows = materialize(
        fingerprinted.withColumn(
            "fingerprint", F.coalesce("fingerprint", F.lit(0)).cast("bigint")
        )
    )
    copies = materialize(
        rows.groupBy("fingerprint").agg(
            F.count("*").alias("n"), F.min(id_col).alias("first_id")
        )
    )
    others = _neighbour_lists(copies, radius, capacity).select(
        "fingerprint",
        F.aggregate(
            "near.n", F.lit(0).cast("bigint"), lambda total, n: total + n
        ).alias("n"),
        F.array_min("near.first_id").alias("first_id"),
    )
    size = unique_column_name(rows, "_copies")
    within_reach = copies.withColumn(size, F.col("n")).unionByName(
        others, allowMissingColumns=True
    )
    groups = within_reach.groupBy("fingerprint").agg(
        F.max(size).alias(size),
        (F.sum("n") - 1).alias("n_near"),
        F.min("first_id").alias("first_near_id"),
    )
    return join_groups(
        rows.drop("n_near", "first_near_id"), materialize(groups), "fingerprint", size
    ).drop(size)
