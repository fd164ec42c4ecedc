"""Test the physical plan properties and partition balance that queries need to scale on a cluster."""

import inspect
import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from msgsift import runtime
from msgsift.config import RunConfig
from msgsift.jobs import fitting
from msgsift.models.passes import Blocks
from msgsift.operators import joins, metrics, ordering
from msgsift.plans import corpus, features, inputs, runs, scores, terms, text
from msgsift.sources.tables import SCHEMAS
from msgsift.streaming import jobs

BATCH_QUERIES = [
    function
    for module in (corpus, text, features, terms, scores, runs)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share a single key."""
    return spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 0, id % 1000) AS key")


@pytest.fixture(scope="module")
def empty_tables(tables, tmp_path_factory):
    return tables.replaced(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.mark.parametrize("query", [*BATCH_QUERIES])
def test_queries_handle_empty_tables_and_avoid_cartesian_products(
    spark, empty_tables, capsys, query
):
    if query is runs.best_runs:
        with pytest.raises(ValueError):
            query(spark, empty_tables.path)
        return
    expected_row_counts = {
        corpus.column_profile: 6,
        corpus.corpus_quality_summary: 1,
        corpus.text_audit: 1,
        terms.approx_vocabulary_size: 4,
    }
    result = query(spark, empty_tables.path)
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", get_query_plan(result, capsys)
    )
    assert len(result.collect()) == expected_row_counts.get(query, 0)


def test_unused_columns_and_python_udfs_are_pruned(spark, tables, capsys):
    assert "ReadSchema: struct<v1:string>" in get_query_plan(
        corpus.label_counts(spark, tables.path), capsys
    )
    style_plan = get_query_plan(features.style_features(spark, tables.path), capsys)
    assert (
        "ReadSchema: struct<msg_id:bigint,v2:string>" in style_plan
        and "Python" not in style_plan
    )
    assert (
        get_query_plan(text.clean_columns(spark, tables.path), capsys).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_filters_are_pushed_down_to_scan(spark, tables, capsys):
    assert re.search(
        r"PushedFilters: \[[^]]*In\(target",
        get_query_plan(scores.run_metrics(spark, tables.path), capsys),
    )
    assert "PushedFilters: [In(v1" in get_query_plan(
        features.dense_feature_profile(spark, tables.path), capsys
    )


def test_tfidf_shuffles_messages_but_not_terms(spark, tables, capsys):
    plan = get_query_plan(terms.char_tfidf(spark, tables.path), capsys)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["msg_id"]
    assert plan.index("Exchange hashpartitioning") > plan.rindex("Generate")


def test_lookup_join_distributes_hot_key_across_partitions(
    spark, skewed, little_room, capsys
):
    joined_df = joins.join_lookup(
        skewed, spark.range(900).toDF("key"), "key", ["id"], "left"
    )
    assert "Broadcast" not in get_query_plan(joined_df, capsys)
    assert joined_df.count() == 40_000 and get_max_partition_fraction(joined_df) < 0.3


def test_join_by_frequency_does_not_shuffle_hot_key(skewed, little_room):
    counts_df = runtime.materialize(skewed.groupBy("key").count())
    frequent_df, rare_df = joins.split_by_frequency(counts_df, "count")
    assert frequent_df.collect() == [(0, 20_000)] and rare_df.count() == 500
    joined_df = joins.join_by_frequency(
        skewed.repartition(8), counts_df, ["key"], "count"
    )
    assert joined_df.count() == 40_000 and get_max_partition_fraction(joined_df) < 0.2


def test_running_sums_range_partition_skewed_group(skewed, little_room):
    sums_df = ordering.running_sums(
        skewed.withColumn("one", F.lit(1)), "key", F.asc("id"), ["one"]
    )
    hot_key_rows = (
        sums_df.filter("key = 0").select("id", "one_running", "one_total").collect()
    )
    assert sorted(hot_key_rows) == [(2 * i, i + 1, 20_000) for i in range(20_000)]
    assert get_max_partition_fraction(sums_df) < 0.45


def test_running_sums_do_not_reshuffle_range_partitions(skewed, capsys):
    amounts_df = skewed.withColumn("amount", F.nullif(F.col("id") % 3, F.lit(1)))
    sums_df = ordering.running_sums(amounts_df, "key", F.desc("id"), ["amount"])
    assert not re.search(
        "Exchange (hash|range)partitioning|Window", get_query_plan(sums_df, capsys)
    )
    window_sums_df = ordering.running_sums(
        amounts_df, "key", F.desc("id"), ["amount"], max_group_rows=20_000
    )
    assert sorted(sums_df.select(window_sums_df.columns).collect()) == sorted(
        window_sums_df.collect()
    )


def test_redeliveries_are_deduplicated_using_only_ids(spark, capsys):
    ids_df = spark.range(40_000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS inbox_id"
    )
    inbox_df = runtime.materialize(
        ids_df.withColumn("text", F.col("inbox_id").cast("string"))
    )
    assert inbox_df.filter(jobs._is_first_in_batch("inbox_id")).count() == 4 * 501
    deduplicated_df = jobs._deduplicate_inbox(inbox_df)
    assert re.search(
        r"ArrowEvalPython \[\w+\(inbox_id#\w+\)",
        get_query_plan(deduplicated_df, capsys),
    )
    assert sorted(deduplicated_df.collect()) == [
        (key, str(key)) for key in (0, *range(1, 1000, 2))
    ]


def test_block_sum_handles_many_partitions_including_empty_ones(spark, any_room):
    blocks = Blocks.of(
        spark.range(10, numPartitions=12), lambda batch: batch["id"].to_numpy()
    )
    assert blocks.sum(2, lambda ids: np.array([len(ids), ids.sum()])).tolist() == [
        10,
        45,
    ]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session)


def test_run_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "sweep")
    results = runtime.run_concurrently(
        spark, lambda item: (item, sc.getLocalProperty("owner")), range(5), 3
    )
    sc.setLocalProperty("owner", None)
    assert results == [(item, "sweep") for item in range(5)]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda item: 1 / item, range(5), 3)


def test_rank_limit_and_deduplication_apply_before_shuffle(
    spark, tables, capsys, monkeypatch
):
    monkeypatch.setattr(metrics, "materialize", lambda df: df)
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(scores.sample_predictions(spark, tables.path), capsys),
    )
    plan = get_query_plan(inputs.read_inbox_messages(spark, tables.path), capsys)
    assert plan.rindex("HashAggregate") > plan.rindex("Exchange")


def test_fit_is_unchanged_when_cached_blocks_are_evicted_before_every_pass(
    spark, tables, monkeypatch
):
    config = RunConfig(
        model_name="boosted_trees", svd_components=5, model_params={"n_estimators": 70}
    )
    evicted_rdd_ids = []

    def fit_and_collect_scores():
        run = fitting.fit_run(
            inputs.read_corpus_messages(spark, tables.path), ["msg_id"], config
        )
        return sorted(run.scores.collect())

    def with_cache_eviction(start_pass):
        def wrapper(*args):
            for rdd in spark._jsc.getPersistentRDDs().values():
                spark._jsc.sc().env().blockManager().master().removeRdd(rdd.id(), True)
                evicted_rdd_ids.append(rdd.id())
            return start_pass(*args)

        return wrapper

    baseline_scores = fit_and_collect_scores()
    for cls, method_name in ((type(spark.range(0)), "mapInArrow"), (Blocks, "sum")):
        monkeypatch.setattr(
            cls, method_name, with_cache_eviction(getattr(cls, method_name))
        )
    assert fit_and_collect_scores() == baseline_scores and len(evicted_rdd_ids) > 11
