"""Data skew tests: with broadcast joins disabled, a slide that holds most of the rows is split across tasks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from slideloom.kernels.network import Architecture, Network
from slideloom.operators.bags import BagPartitioner
from slideloom.operators.inference import predict_members
from slideloom.operators.lookups import join_lookup
from slideloom.operators.metrics import roc_points
from slideloom.operators.patching import contours_to_patches
from slideloom.operators.scores import with_percentiles
from slideloom.operators.splits import count_by_class
from slideloom.queries import get_query_registry
from slideloom.runtime import create_local_df
from slideloom.tasks import TUMOR
from tests.helpers import collect_tuples, assert_rows_equal, session_settings

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def test_count_by_class_avoids_join_for_single_task(spark, capsys):
    members = spark.range(9).selectExpr(
        "'tumor' AS task", "0 AS fold", "'val' AS split", "int(id % 2) AS y"
    )
    count_by_class(members, ["fold"], [TUMOR]).explain()
    assert not re.search("Join|Cartesian", capsys.readouterr().out)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(200).selectExpr(
        "nullif(string(id % 5), '4') AS slide_id", "id % 70 AS n"
    )
    lookup = create_local_df(
        spark,
        [("0", "a"), ("1", "b"), ("1", "c"), ("9", "d")],
        "slide_id string, value string",
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        assert_rows_equal(
            join_lookup(df, lookup, how),
            collect_tuples(df.join(lookup, "slide_id", how)),
        )


@pytest.mark.parametrize("giant", ["'giant'", "NULL"])
def test_salt_count_scales_with_key_frequency(spark, giant):
    df = spark.range(30_000).selectExpr(
        "id", f"if(id < 10000, {giant}, string(id div 10)) AS slide_id"
    )
    lookup = df.select("slide_id").distinct().selectExpr("*", "7 AS setting")
    with session_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "48"}
    ):
        joined = join_lookup(df, lookup, "left").selectExpr(
            "slide_id", "setting", "spark_partition_id() AS task"
        )
        *other_key_partitions, hot_key_partitions = sorted(
            n
            for *_, n in joined.distinct()
            .groupBy("slide_id", "setting")
            .count()
            .collect()
        )
    assert set(other_key_partitions) == {1} and hot_key_partitions > 36


def test_salted_join_evaluates_udf_once_and_accepts_mismatched_key_types(spark):
    row_counter = spark.sparkContext.accumulator(0)
    source_df = spark.range(200).selectExpr("id", "id % 3 AS fold")

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    lookup = create_local_df(spark, [(0, "a"), (1, "b")], "fold int, value string")
    expected = [(n % 3, n, "ab"[n % 3]) for n in range(200) if n % 3 < 2]
    with session_settings(spark, LARGE_SCALE_CONF):
        for df in (source_df, source_df.mapInArrow(count_rows, source_df.schema)):
            assert_rows_equal(join_lookup(df, lookup, keys=["fold"]), expected)
    assert row_counter.value == 200


@pytest.mark.parametrize(
    "name", ["create_case_splits", "evaluate_checkpoints", "render_saved_heatmaps"]
)
def test_results_match_with_broadcast_joins_disabled(spark, awkward_dir, name):
    expected = collect_tuples(get_query_registry()[name](spark, awkward_dir))
    with session_settings(spark, LARGE_SCALE_CONF):
        assert_rows_equal(get_query_registry()[name](spark, awkward_dir), expected)


def test_pooling_bags_with_hashed_ids_shuffles_features_once(spark, capsys):
    features = spark.range(30_000).selectExpr(
        "xxhash64(id) AS patch_id",
        "if(id < 20000, 'giant', string(id div 100)) AS slide_id",
        "array_repeat(float(id % 7), 128) AS features",
    )
    members = features.select("slide_id").distinct().selectExpr("*", "0 AS model_no")
    with session_settings(spark, LARGE_SCALE_CONF):
        sizes = (
            BagPartitioner.for_vectors(features, 128)
            .gather(features, members)
            .selectExpr("size(patches)")
            .collect()
        )
        predictions = predict_members(
            features,
            members,
            {0: Network.fresh(Architecture("gated", 2), 128, 4, 2, [0])},
        )
        predictions.explain("formatted")
        assert predictions.agg(F.sum("bag_size")).first()[0] == 30_000
    assert len(sizes) == 100 + 10 and max(sizes)[0] < 2200
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*\b(features|patches|buf)#",
                capsys.readouterr().out,
            )
        )
        == 1
    )


def test_chunk_size_is_bounded_when_slide_count_exceeds_list_limit(spark, monkeypatch):
    monkeypatch.setattr("slideloom.operators.bags._LISTED_SLIDES", 2)
    patches = spark.range(4000).selectExpr(
        "id AS patch_id", "string(floor(sqrt(id) / 8)) AS slide_id"
    )
    sizes = [
        size
        for (size,) in BagPartitioner(patches, 100)
        .gather(patches)
        .selectExpr("size(patches)")
        .collect()
    ]
    assert sum(sizes) == 4000 and max(sizes) < 140
