import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from msgsift.llm.fingerprints import (
    add_neighbours,
    fingerprint,
    hamming_similarity,
    find_near_fingerprint_pairs,
)
from tests.llm.samples import (
    assert_extra_columns_unchanged,
    clustered_fingerprints,
    row_counter,
    hamming_distance,
    make_documents,
    make_edge_case_documents,
    signed,
    texts_by_doc_id,
)
from tests.support import assert_rows


def weighted_simhash(text: str) -> int:
    votes = np.zeros(64)
    for word, count in Counter(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    ).items():
        bits = np.uint64(xxhash.xxh64_intdigest(word.encode(), 42)) >> np.arange(
            64, dtype=np.uint64
        ) & np.uint64(1)
        votes += np.where(bits, 1, -1) * min(
            round(len(word) * (1 + math.log(count))), 255
        )
    return signed(sum(1 << bit for bit in range(64) if votes[bit] > 0))


def test_fingerprints_match_reference_simhash(spark, corpus):
    texts = texts_by_doc_id(corpus) | {
        -5: " ".join(f"{number:0300}" for number in range(400))
    }
    fingerprinted = (
        make_documents(spark, texts.items())
        .repartition(2)
        .select("doc_id", fingerprint("text"))
    )
    assert_rows(
        fingerprinted,
        [(doc_id, weighted_simhash(text)) for doc_id, text in texts.items()],
    )


def test_similarity_decreases_as_more_words_change(spark):
    def make_text(n_changed: int):
        return F.lit(
            " ".join(f"{'new' if i < n_changed else 'old'}{i}" for i in range(400))
        )

    texts = spark.range(1).select(
        *(make_text(n_changed).alias(f"t{n_changed}") for n_changed in (0, 4, 150, 400))
    )
    similarities = (
        hamming_similarity(fingerprint("t0"), fingerprint(name))
        for name in texts.columns
    )
    identical, minor_edit, major_edit, unrelated = texts.select(*similarities).first()
    assert identical == 1 >= minor_edit > 0.9 > major_edit > unrelated


@pytest.mark.parametrize("radius, capacity", [(3, 256), (3, 8), (1, 3), (0, 8)])
def test_block_tables_find_all_pairs_within_radius(
    spark, little_room, radius, capacity
):
    distinct = clustered_fingerprints(seed=radius)
    values = distinct + distinct[:1] * 100
    df = spark.createDataFrame(
        pa.table({"doc_id": range(len(values)), "fingerprint": values})
    )
    pairs = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(distinct, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert_rows(find_near_fingerprint_pairs(df, radius, capacity), pairs, 2)

    neighbours = [
        [
            doc_id
            for doc_id, other in enumerate(values)
            if hamming_distance(value, other) <= radius
        ]
        for value in values
    ]
    result = add_neighbours(df, radius=radius, capacity=capacity).select(
        "doc_id", "n_near", "first_near_id"
    )
    assert_rows(
        result,
        [
            (doc_id, len(near_ids) - 1, near_ids[0])
            for doc_id, near_ids in enumerate(neighbours)
        ],
    )


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).withColumn(
        "fingerprint", F.when(F.isnotnull("text"), fingerprint("text"))
    )
    result = add_neighbours(docs)
    assert row_counter(result, "doc_id", "n_near", "first_near_id") == {
        (1, 2, 1): 2,
        (None, 2, 1): 1,
        (2, 1, 2): 1,
        (3, 1, 2): 1,
        (4, 0, 4): 2,
        (None, 0, None): 1,
    }
    assert_extra_columns_unchanged(result, "fingerprint")
    assert add_neighbours(docs.limit(0)).isEmpty()
