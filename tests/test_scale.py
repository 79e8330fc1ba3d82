"""Tests for scalability: efficient query plans, skew handling and shared scratch storage."""

import random
import re
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from citemill import workspace
from citemill.models.common import PredictionResult
from citemill.operators.completeness import build_completeness_table
from citemill.operators.graph import cache_weighted_edges, propagate_rank
from citemill.operators.sequence import top_per_group, with_neighbours
from citemill.operators.skew import HotKeys, salted_join
from citemill.queries import deduplication, extraction, inputs
from citemill.session import overridden
from citemill.sources.folder import Folder
from tests.helpers import to_multiset, get_executed_plan

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def cluster_settings(spark):
    with overridden(spark, CLUSTER_LIKE_CONF):
        yield


def largest_task_share(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_publish_uses_two_shuffles_with_partial_aggregation_and_column_pruning(
    spark, sample_tables
):
    plan = get_executed_plan(
        build_completeness_table(inputs.citations(spark, sample_tables))
    )
    assert re.findall(r"Exchange (\w+)\((\w+)", plan) == [
        ("hashpartitioning", "pmid"),
        ("hashpartitioning", "doi"),
    ]
    assert plan.count("partial_max") == 2
    assert not re.search(r"partial_max.*\babstract#", plan)
    assert not re.search("Python|Arrow|SinglePartition|journal_title|grants", plan)


def test_stage_counts_scans_four_columns_once(spark, sample_tables):
    plan = get_executed_plan(deduplication.stage_counts(spark, sample_tables))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<pmid:bigint,doi:string,date_revised:date,source_file:string>"
    ]


def test_xml_is_parsed_once_in_jvm_with_pruned_schema(spark, sample_tables):
    plan = get_executed_plan(extraction.flatten_citations(spark, sample_tables))
    assert plan.count("from_xml(") == 1
    assert not re.search("Python|Arrow", plan)
    assert "ArticleTitle" not in get_executed_plan(
        extraction.extract_dates(spark, sample_tables)
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    plan = get_executed_plan(top_per_group(df, ["group"], [F.col("id")], 3))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_key_duplicates(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    skewed_df = spark.range(0, 9000, 1, 32).select(join_key.alias("key"))
    lookup_df = spark.range(0, 9000, 2).groupBy(F.col("id").alias("key")).count()

    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(skewed_df.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.25


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(3)
    with pytest.raises(ValueError):
        salted_join(df, df, ["id"], "full")
    with pytest.raises(TypeError):
        salted_join(df, df.select(F.col("id").cast("int")), ["id"])


def test_with_neighbours_matches_window_functions_and_distributes_hot_key(spark):
    rng = random.Random(6)
    skewed_df = spark.createDataFrame(
        [
            (
                rng.choice([0, rng.randrange(500)]),
                rng.choice([None, 1]),
                n,
                rng.choice([None, n]),
            )
            for n in range(6000)
        ],
        "key INT, major INT, minor INT, value INT",
    )
    window = Window.partitionBy("key").orderBy("major", "minor")
    expected_cols = [
        f.over(window) for f in (F.row_number(), F.lag("value"), F.lead("value"))
    ]

    actual_df = with_neighbours(
        skewed_df, "key", ["major", "minor"], F.col("value"), F.col("value")
    )
    assert to_multiset(actual_df) == to_multiset(skewed_df.select("*", *expected_cols))
    assert largest_task_share(actual_df) < 0.2


@pytest.mark.parametrize("n_nodes", [3, 3000])
def test_pagerank_iteration_does_not_shuffle_edges(spark, n_nodes):
    edges_df = spark.range(3000).selectExpr(f"id % {n_nodes} AS node", "id AS target")
    out_degrees_df = workspace.pin(
        edges_df.groupBy("node").agg(F.count("*").alias("n_out")), "degrees"
    )
    hot_keys = HotKeys.of(edges_df, ["node"])
    assert len(hot_keys.salts) == (3 if n_nodes == 3 else 0)

    weighted_edges_df = cache_weighted_edges(
        edges_df, out_degrees_df, hot_keys, tasks=4
    )
    plan = get_executed_plan(
        propagate_rank(
            weighted_edges_df, out_degrees_df.toDF("node", "amount"), hot_keys, 0.85
        )
    )
    weighted_edges_df.unpersist()
    assert (
        "Exchange"
        not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    )


def test_materialized_data_is_stored_under_shared_root(spark):
    materialized_df, total = workspace.materialize_with_metric(
        spark.range(5), "numbers", F.sum("id")
    )
    assert total == 10
    root = workspace.shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialized_df.inputFiles())


def test_cleanup_removes_only_data_materialized_in_temporary_scope(spark):
    retained_df = workspace.pin(spark.range(3), "lasting")
    with workspace.temporary_pins():
        temp_files = workspace.pin(retained_df, "passing").inputFiles()
    assert temp_files and not any(
        Folder.at(spark, path).exists() for path in temp_files
    )
    assert retained_df.count() == 3


def test_cleanup_keeps_only_materialized_data_referenced_by_result(spark):
    temp_files = []

    @workspace.drops_unread_pins
    def predict():
        intermediate_df = workspace.pin(spark.range(3), "passing")
        temp_files.extend(intermediate_df.inputFiles())
        return PredictionResult(workspace.pin(intermediate_df, "lasting"), {})

    assert predict().rows.count() == 3
    assert temp_files and not any(
        Folder.at(spark, path).exists() for path in temp_files
    )


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(spark)
