"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsift.operators.joins import fits_broadcast
from msgsift.runtime import materialize

WHITE_SPACE = r"\x20\x09-\x0D"
# Number of largest groups to broadcast. Any other group holds at most 1 / MAX_BROADCAST_GROUPS of the rows.
MAX_BROADCAST_GROUPS = 4_096
# Keep a hot key's salt buckets much smaller than a task's load, since several may hash to the same partition.
_SHARES_PER_TASK = 4


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, uppercase, uppercase.lower())
    )


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Referenced directly in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def document_key(id_col: str, text_col: str) -> Column:
    """Build a struct key that sorts by id, nulls last, and distinguishes texts with duplicate or null ids."""
    return F.struct(
        F.isnull(id_col).alias("no_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a scanned or materialized join side if it fits the size limit, otherwise hint a sort-merge join.

    The sort-merge join does not handle skew, so use `broadcast_or_salted_join` if there may be hot keys.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def salt_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    n_buckets: int,
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides of a join so that no salted key has much more than 1 / `n_buckets` of the rows.

    Rows are first counted by key. Rows with a hot key are spread over several salts by hashing `salt_by`, and only
    those keys are replicated in `lookup`. Fewer than `n_buckets` keys can be hot, and only their hashes are broadcast.
    """
    key_hash = F.xxhash64(*on)
    n_salts = F.coalesce("_n_salts", F.lit(1))
    counts = materialize(df.groupBy(key_hash.alias("_hot_key")).count())
    threshold = (counts.agg(F.sum("count")).first()[0] or 0) // n_buckets + 1
    hot_keys = counts.filter(F.col("count") > threshold).select(
        "_hot_key", F.ceil(F.col("count") / threshold).alias("_n_salts")
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(
            F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left"
        ).select(*side.columns, salt.alias("_salt"))

    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return add_salt(df, F.pmod(F.xxhash64(salt_by), n_salts)), add_salt(
        lookup, all_salts
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join `df` to a lookup table of any size with one row per key, salting hot keys. Reads `df` twice."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df, salted_lookup = salt_hot_keys(
        df, lookup, on, salt_by, _SHARES_PER_TASK * n_partitions
    )
    return salted_df.join(salted_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a scanned or materialized lookup table if it fits the size limit, otherwise use `salted_join`."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, salt_by, how)


def join_groups(
    df: DataFrame, groups: DataFrame, key_col: str, size_col: str
) -> DataFrame:
    """Inner-join `df` to one row per group, both materialized. The largest groups are broadcast to avoid a skewed shuffle."""
    largest = (
        groups.filter(F.col(size_col) > 1)
        .orderBy(F.desc(size_col), key_col)
        .limit(MAX_BROADCAST_GROUPS)
    )
    remaining = df.join(F.broadcast(largest.select(key_col)), key_col, "left_anti")
    return df.join(F.broadcast(largest), key_col).unionByName(
        remaining.join(groups.hint("merge"), key_col)
    )
