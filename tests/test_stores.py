"""Tests for persisted stages: completed work is skipped, partial writes are retried, and no rows are duplicated."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from slideloom.plans.inference import store_attention
from slideloom.queries import models, get_query_registry
from slideloom.runtime import (
    create_local_df,
    materialise,
    passing_folder,
    new_scratch_path,
)
from slideloom.sources import chunks as chunking
from slideloom.sources.checkpoints import (
    networks_to_df,
    load_network,
    iter_network_batches,
)
from slideloom.sources.chunks import staged_chunks
from slideloom.sources.slide_store import SlideStore
from slideloom.sources.tables import read_table, read_tables
from slideloom.sources.versions import path_exists
from slideloom.tasks import SUBTYPE
from tests.helpers import (
    collect_tuples,
    assert_rows_equal,
    with_row_counter,
    list_parquet_files,
    session_settings,
)


def _create_slide_values_df(spark, **values):
    return create_local_df(spark, values.items(), "slide_id string, value int")


def _update_store(
    store, df, build=lambda pending_df: pending_df.filter("value > 0"), redo=False
):
    return store.update(df.select("slide_id"), build, df, redo=redo)


def test_skips_completed_slides_even_with_empty_output(spark, tmp_path):
    store = SlideStore(spark, str(tmp_path))
    assert_rows_equal(
        _update_store(store, _create_slide_values_df(spark, a=1, b=1, empty=0)),
        [("a", 1), ("b", 1)],
    )
    assert_rows_equal(
        _update_store(store, _create_slide_values_df(spark, b=2, empty=2, c=2)),
        [("b", 1), ("c", 2)],
    )
    assert_rows_equal(store.slides(), [("a",), ("b",), ("c",), ("empty",)])
    assert_rows_equal(store.read_slide("a"), [("a", 1)])

    files_before = list_parquet_files(tmp_path)
    _update_store(store, _create_slide_values_df(spark, a=3))
    assert list_parquet_files(tmp_path) == files_before


def test_redo_replaces_slide_rows_without_deleting_files(spark, tmp_path):
    store = SlideStore(spark, str(tmp_path))
    _update_store(store, _create_slide_values_df(spark, a=1, b=1, c=1))
    files_before = list_parquet_files(tmp_path)
    _update_store(store, _create_slide_values_df(spark, a=2, b=0), redo=True)
    assert_rows_equal(store.read(), [("a", 2), ("c", 1)])
    assert files_before < list_parquet_files(tmp_path)


def test_read_slide_prunes_unrelated_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("slideloom.sources.slide_store.UNINDEXED_FILES", 2)
    df = spark.range(60, numPartitions=6).selectExpr(
        "string(id div 15) AS slide_id", "id AS value"
    )
    store = SlideStore(spark, str(tmp_path))
    store.update(df.select("slide_id").distinct(), lambda pending_df: pending_df, df)
    assert_rows_equal(store.read_slide("1"), [("1", value) for value in range(15, 30)])
    assert len(store.read_slide("1").inputFiles()) == 2
    with pytest.raises(KeyError):
        store.read_slide("01")


def test_reprocesses_partially_written_slides(spark, tmp_path):
    store = SlideStore(spark, str(tmp_path), ["first", "second"])
    input_df = _create_slide_values_df(spark, a=1)
    with pytest.raises(Exception, match="stopped"):
        store.update_tables(
            input_df,
            lambda df: [df, df.selectExpr("*", "int(raise_error('stopped')) AS n")],
            input_df,
        )
    assert list_parquet_files(tmp_path) and store.is_empty()
    store.update_tables(input_df, lambda df: [df, df], input_df)
    assert_rows_equal(store.read("first"), [("a", 1)])


def test_reprocesses_slide_when_attributes_or_settings_change(spark, tmp_path):
    def update(input_df, factor):
        store = SlideStore(spark, str(tmp_path))
        stored_df = store.update(
            input_df,
            lambda df: df.withColumn("value", factor * df.value),
            input_df,
            settings=factor,
        )
        return sorted(collect_tuples(stored_df)), sorted(
            slide_id for (slide_id,) in collect_tuples(store.new_slides())
        )

    assert update(_create_slide_values_df(spark, a=1, b=1), 10) == (
        [("a", 10), ("b", 10)],
        ["a", "b"],
    )
    assert update(_create_slide_values_df(spark, a=1, b=2), 10) == (
        [("a", 10), ("b", 20)],
        ["b"],
    )
    assert update(_create_slide_values_df(spark, a=1, b=1), 10) == (
        [("a", 10), ("b", 10)],
        ["b"],
    )
    assert update(_create_slide_values_df(spark, a=1, b=1), 7) == (
        [("a", 7), ("b", 7)],
        ["a", "b"],
    )


def test_interrupted_stage_resumes_after_completed_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("slideloom.sources.chunks.CHUNK_SLIDES", 2)
    input_df = materialise(_create_slide_values_df(spark, a=1, b=2, c=3, d=4, e=5))
    failing_expr = F.expr("if(value = 5, raise_error('stopped'), value)")
    with pytest.raises(Exception, match="stopped"):
        _update_store(
            SlideStore(spark, str(tmp_path)),
            input_df,
            lambda df: df.withColumn("value", failing_expr),
        )
    resumed_store = SlideStore(spark, str(tmp_path))
    assert_rows_equal(_update_store(resumed_store, input_df), collect_tuples(input_df))
    assert_rows_equal(resumed_store.new_slides(), [("e",)])


def test_chunking_unsorted_input_computes_each_row_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("slideloom.sources.chunks.CHUNK_SLIDES", 4)
    input_df = spark.range(6400, numPartitions=3).selectExpr(
        "string(id * 7 % 40) AS slide_id", "id AS value"
    )
    store = SlideStore(spark, str(tmp_path))
    slides_df = input_df.select("slide_id").distinct()
    for settings, requested_df, n_chunks in (
        ("first", slides_df, 10),
        ("second", slides_df.filter("slide_id < 12"), 13),
    ):
        counted_df, row_counter = with_row_counter(input_df)
        stored_df = store.update(
            requested_df,
            lambda df: df.union(df.filter("value < 0")),
            counted_df,
            settings=settings,
        )
        assert_rows_equal(
            stored_df, collect_tuples(input_df.join(requested_df, "slide_id"))
        )
        assert (row_counter.value, len(list(tmp_path.glob("0*")))) == (6400, n_chunks)
    assert_rows_equal(store.read(), collect_tuples(input_df))


@pytest.mark.parametrize(
    ("slide_no", "is_sorted"), [("id div 16", True), ("id % 40", False)]
)
def test_range_partitioned_table_is_read_without_staging(
    spark, monkeypatch, slide_no, is_sorted
):
    monkeypatch.setattr("slideloom.sources.chunks.CHUNK_SLIDES", 8)
    df = materialise(
        spark.range(640, numPartitions=7).selectExpr(
            f"string(10 + {slide_no}) AS slide_id", "id"
        )
    )
    slides_df = materialise(df.select("slide_id").distinct().filter("slide_id != 33"))
    collected_rows = []
    with staged_chunks(slides_df, [df.filter("id > 0")], only_theirs=True) as chunks:
        for chunk_slides_df, chunk_df in chunks:
            assert (set(chunk_df.inputFiles()) >= set(df.inputFiles())) == is_sorted
            assert_rows_equal(
                chunk_df.select("slide_id").distinct(), collect_tuples(chunk_slides_df)
            )
            collected_rows += collect_tuples(chunk_df)
    assert_rows_equal(df.filter("id > 0 AND slide_id != 33"), collected_rows)


@pytest.mark.parametrize(
    "name", ["extract_patch_images", "render_saved_heatmaps", "stream_slide_processing"]
)
def test_chunked_image_jobs_match_unchunked_results(
    spark, awkward_dir, monkeypatch, name
):
    unchunked_rows = collect_tuples(get_query_registry()[name](spark, awkward_dir))
    monkeypatch.setattr("slideloom.sources.chunks.CHUNK_SLIDES", 8)
    assert_rows_equal(get_query_registry()[name](spark, awkward_dir), unchunked_rows)


def test_failed_slide_has_no_rows_until_retry_succeeds(spark, tmp_path):
    store = SlideStore(spark, str(tmp_path), ["first", "second"])

    def run_attempt(**values):
        def build_tables(df):
            flagged_df = df.selectExpr(
                "*",
                "explode(array(NULL, if(value < 0, 'made-up fault', NULL))) AS fault",
            )
            return [df, store.without_faults(flagged_df, "halving").distinct()]

        input_df = _create_slide_values_df(spark, **values)
        valid_rows = [item for item in values.items() if item[1] > 0]
        for result_df in (
            *store.update_tables(input_df, build_tables, input_df),
            store.read("second"),
            store.slides(),
        ):
            assert_rows_equal(result_df, valid_rows)
        return collect_tuples(store.faults())

    assert run_attempt(a=1, b=-1) == [("b", "halving", "made-up fault", 1)]
    assert run_attempt(a=1, b=-1) == [("b", "halving", "made-up fault", 2)]
    assert run_attempt(a=-2, b=2) == [("a", "halving", "made-up fault", 2)]
    with pytest.raises(KeyError):
        store.read_slide("a", "first")
    assert run_attempt(a=3, b=2) == []
    assert_rows_equal(store.attempts(), [("a", None, None, 3), ("b", None, None, 3)])


def test_long_labels_with_common_prefix_get_separate_partitions(spark, tmp_path):
    labels = [(str(n), "Плоскоклеточный рак " * 5 + str(n)) for n in range(2)]
    slides_df = create_local_df(spark, labels, "slide_id string, label string")
    SlideStore(spark, str(tmp_path), grouped_by=["label"]).update(
        slides_df, lambda df: df.drop("label"), slides_df
    )
    assert len(list(tmp_path.glob("*/rows/label=*"))) == 2


def test_attention_is_recomputed_only_when_new_patches_arrive(
    spark, awkward_dir, tmp_path
):
    features_df, checkpoints_df = read_tables(
        spark, awkward_dir, "patch_features", "checkpoints"
    )
    network = load_network(checkpoints_df, "tumor_gated")
    store_attention(features_df.filter("patch_id % 2 = 0"), network, f"{tmp_path}/used")
    fresh_df, updated_df = (
        store_attention(features_df, network, f"{tmp_path}/{name}")
        for name in ("fresh", "used")
    )
    assert_rows_equal(updated_df.select(*fresh_df.columns), collect_tuples(fresh_df))
    files_before = list_parquet_files(tmp_path)
    store_attention(features_df.union(features_df), network, f"{tmp_path}/used")
    assert list_parquet_files(tmp_path) == files_before


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    input_df = materialise(_create_slide_values_df(spark, a=1, b=2))
    stored_df = _update_store(
        SlideStore(spark, str(tmp_path)),
        input_df,
        lambda df: df.mapInArrow(fail_once, df.schema),
    )
    assert_rows_equal(stored_df, [("a", 1), ("b", 2)])


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "work")
    second_path = new_scratch_path(spark, "work")
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_temp_dir_cleanup_preserves_other_scratch_data(spark):
    materialised_df = materialise(spark.range(3))
    with passing_folder(spark, "work") as temp_dir:
        materialised_df.write.parquet(temp_dir)
        assert path_exists(spark, temp_dir)
    assert not path_exists(spark, temp_dir) and materialised_df.count() == 3


def test_checkpoints_round_trip_under_new_name(spark, awkward_dir):
    for model_name in ("subtype_multi", "tumor_plain", "subtype_max"):
        network = load_network(
            read_table(spark, awkward_dir, "checkpoints"), model_name, 2
        )
        reloaded = load_network(networks_to_df(spark, {("copy", 0): network}), "copy")
        assert reloaded.form == network.form
        assert all(
            (reloaded.tensors[name] == tensor).all()
            for name, tensor in network.tensors.items()
        )


def test_rejects_invalid_checkpoints(spark, awkward_dir):
    checkpoints_df = read_table(spark, awkward_dir, "checkpoints")
    invalid_cases = {
        "lacks att_b.bias, att_b.weight": checkpoints_df.filter(
            "tensor NOT LIKE 'att_b%'"
        ),
        "has the shape": checkpoints_df.withColumn(
            "shape", F.expr("if(tensor = 'cls.weight', reverse(shape), shape)")
        ),
        "values for the shape": checkpoints_df.withColumn(
            "weights", F.slice("weights", 1, 20)
        ),
        "saved for the folds": checkpoints_df.filter("fold > 0"),
    }
    for message, invalid_df in invalid_cases.items():
        with pytest.raises(ValueError, match=message):
            load_network(invalid_df, "tumor_gated")
    with pytest.raises(ValueError, match="3 classes of task subtype"):
        load_network(checkpoints_df, "tumor_gated", task=SUBTYPE)


def test_networks_exceeding_max_weights_are_evaluated_in_batches(
    spark, awkward_dir, monkeypatch
):
    unbatched_rows = collect_tuples(models.evaluate_checkpoints(spark, awkward_dir))
    monkeypatch.setattr("slideloom.sources.checkpoints.MAX_WEIGHTS", 4000)
    batches = iter_network_batches(
        read_table(spark, awkward_dir, "checkpoints"), "tumor_gated"
    )
    assert [list(batch) for batch in batches] == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]
    assert_rows_equal(models.evaluate_checkpoints(spark, awkward_dir), unbatched_rows)


def test_chunked_heatmaps_stage_pixels_and_canvas_once(spark, awkward_dir, monkeypatch):
    query = get_query_registry()["create_attention_heatmaps"]
    original_stage = chunking._stage
    staged_cols = []
    unchunked_rows = collect_tuples(query(spark, awkward_dir))
    slide_ids = sorted({row[0] for row in unchunked_rows})
    monkeypatch.setattr(
        chunking, "chunk_cuts", lambda slides_df: [slide_ids[len(slide_ids) // 2]]
    )
    monkeypatch.setattr(
        chunking,
        "_stage",
        lambda df, *args: staged_cols.extend(df.columns) or original_stage(df, *args),
    )
    assert_rows_equal(query(spark, awkward_dir), unchunked_rows)
    assert [staged_cols.count(name) for name in ("rgb", "ring", "tissue")] == [1, 1, 1]


@pytest.mark.parametrize("in_place", [False, True])
def test_each_chunk_is_read_by_multiple_tasks(spark, tmp_path, monkeypatch, in_place):
    monkeypatch.setattr(
        chunking,
        "chunk_cuts",
        lambda slides_df: [str(n) for n in range(1200, 3400, 200)],
    )
    df = spark.range(1000, 3400, numPartitions=48).selectExpr(
        "string(id) AS slide_id", "id"
    )
    if in_place:
        df.write.parquet(f"{tmp_path}/two words")
        df = spark.read.parquet(f"{tmp_path}/two words")
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "4m",
    }
    with session_settings(spark, small_partition_conf), staged_chunks(
        df.select("slide_id"), [df]
    ) as chunks:
        for chunk_index, (_, chunk_df) in enumerate(chunks):
            ids, partition_ids = zip(
                *chunk_df.select("id", F.spark_partition_id()).collect(), strict=True
            )
            assert sorted(ids) == list(
                range(1000 + 200 * chunk_index, 1200 + 200 * chunk_index)
            )
            assert len(set(partition_ids)) == chunk_df.rdd.getNumPartitions() > 1
