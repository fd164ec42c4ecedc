import gc
import hashlib
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from msgsift.llm import queries, workers
from msgsift.llm.byte_bpe import (
    Codec,
    decode_documents,
    encode_documents,
    read_ranks,
    build_sentencepiece_model,
)
from msgsift.llm.word_cache import SPLIT_PATTERN, WordCache, unpack_ids, vocabulary_file
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    TEXT_STRATEGY,
    assert_extra_columns_unchanged,
    row_counter,
    make_edge_case_documents,
    texts_by_doc_id,
)
from tests.support import assert_rows


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(
    scope="module", params=[queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    ranks = read_ranks(vocabulary_file(request.param))
    return Codec(build_sentencepiece_model(ranks)), make_tiktoken_encoder(ranks)


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXT_STRATEGY, max_size=4))
@example(["end\n\n", "", "next"])
def test_encoding_matches_tiktoken_and_round_trips(encoders, texts):
    codec, encode = encoders
    ids = codec.encode(pa.array(["before", *texts], pa.string())[1:])
    assert ids.to_pylist() == [pack_token_ids(encode(text)) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_token_unreachable_by_merges_still_matches_whole_word():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    ids = Codec(build_sentencepiece_model(ranks)).encode(pa.array(["abc abc"]))
    assert (
        ids.to_pylist()
        == [pack_token_ids([256, 32, 97, 98, 99])]
        == [pack_token_ids(make_tiktoken_encoder(ranks)("abc abc"))]
    )


def test_incomplete_vocabularies_are_rejected():
    with pytest.raises(ValueError, match="every byte"):
        build_sentencepiece_model({b"a": 0})
    with pytest.raises(ValueError, match="without gaps"):
        build_sentencepiece_model({b"a": 1})


def test_cache_eviction_does_not_change_output():
    cache = WordCache(lambda words: map(str.encode, words), capacity=8)
    text = " ".join(map(str, range(99)))
    assert [cache.encode(pa.array([text, None])).to_pylist() for _ in range(2)] == [
        [text.encode(), b""]
    ] * 2


def test_query_matches_tiktoken(spark, corpus, monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 20_000)
    encode = make_tiktoken_encoder(read_ranks(vocabulary_file(queries.RANKS_FILE)))
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (pack_token_ids(ids), text.encode())
            ),
        )
        for doc_id, text in texts_by_doc_id(corpus).items()
    ]
    assert_rows(queries.bpe_round_trip(spark, corpus.path), expected)


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    path = vocabulary_file(queries.RANKS_FILE)
    encode = make_tiktoken_encoder(read_ranks(path))
    encoded = encode_documents(docs, path)
    assert_extra_columns_unchanged(encoded, "n_tokens", "token_ids")
    ids = [row[0] for row in encoded.select(unpack_ids("token_ids")).collect()]
    assert sorted(ids) == sorted(encode(text or "") for _, text in EDGE_CASE_ROWS)
    decoded = row_counter(decode_documents(encoded, path), "doc_id", "decoded")
    assert decoded == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )
    assert encode_documents(docs.limit(0), path).isEmpty()


def test_workers_release_word_caches_after_job(spark):
    def count_caches(batches):
        list(batches)
        yield pa.record_batch(
            {"n": [sum(type(obj).__name__ == "WordCache" for obj in gc.get_objects())]}
        )

    def get_max_cache_count() -> int:
        return max(
            row.n
            for row in spark.range(64, numPartitions=64)
            .mapInArrow(count_caches, "n bigint")
            .collect()
        )

    baseline = get_max_cache_count()
    texts = spark.range(16, numPartitions=16).selectExpr("string(id) AS text")
    assert (
        encode_documents(texts, vocabulary_file(queries.RANKS_FILE))
        .filter("n_tokens > 0")
        .count()
        == 16
    )
    assert get_max_cache_count() <= baseline


def test_codec_frees_cache_without_garbage_collection():
    codec = Codec(
        build_sentencepiece_model({bytes([byte]): byte for byte in range(256)})
    )
    assert codec.decode(codec.encode(pa.array(["some words"]))).to_pylist() == [
        b"some words"
    ]
    cache_ref = weakref.ref(codec.encode.__self__)
    del codec
    assert cache_ref() is None
