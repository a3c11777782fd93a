"""Test queries on small synthetic tables against hand-calculated results."""

from __future__ import annotations

from math import exp, inf, log, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slideloom.queries import get_query_registry
from slideloom.sources.tables import SCHEMAS
from tests.helpers import assert_rows_equal

SCANS_DIR = "/archive/scans"
T, N = "tumor_tissue", "normal_tissue"
PYRAMID_LEVEL_DIMENSIONS = [(64_000, 32_000), (2000, 1000), (1000, 500), (500, 250)]


def _make_rectangle(x, y, w, h):
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h)]


def _make_entry_row(entry_id, slide_name, **fields):
    return {"entry_id": entry_id, "slide_name": slide_name, **fields}


def _make_output_row(output_id, run, epoch, split, y, probs, inst_loss=None):
    return (
        output_id,
        run,
        0,
        epoch,
        split,
        "a",
        y,
        [log(p) for p in probs],
        probs,
        inst_loss,
    )


INPUT_TABLES = {
    "slide_files": [
        *[(f"{SCANS_DIR}/north/a.svs",)] * 2,
        (f"{SCANS_DIR}/inbox/a.SVS",),
        (f"{SCANS_DIR}/inbox/x.svs.y.svs.md5",),
        (f"{SCANS_DIR}/c.svs",),
        (f"{SCANS_DIR}_old/north/d.svs",),
    ],
    "case_labels": [(1, "north", "old"), (2, "north", "new"), (3, "North", "other")],
    "slides": [
        *[("a", "p", "north", N, "subtype_3", PYRAMID_LEVEL_DIMENSIONS)] * 3,
        ("b", "p", "ridge", T, "subtype_1", [(20_000, 10_000)]),
        ("c", "q", "valley", N, "mixed"),
        ("07", None, "north", "Tumor_tissue", "subtype_2"),
    ],
    "process_list": [
        _make_entry_row(1, "a.svs", sthresh=99, a=17, seg_secs=4.0, patch_secs=-1.0),
        *[
            _make_entry_row(
                2,
                "a",
                keep_ids=" 3,1 ,3",
                contour_fn="",
                x1=32,
                y1=0,
                x2=128,
                y2=32,
                seg_secs=1.0,
            )
        ]
        * 2,
        _make_entry_row(
            3, "b.svs", mthresh=4, exclude_ids="1,", a=5, seg_level=1, patch_secs=0.0
        ),
        _make_entry_row(4, "c.svs", process=0, status="processed"),
    ],
    "tissue_contours": [
        (
            "b",
            0,
            _make_rectangle(0, 0, 2048, 1024),
            [
                _make_rectangle(0, 0, 512, 512),
                _make_rectangle(0, 0, 600, 500),
                _make_rectangle(9, 9, 500, 600),
            ],
        ),
        ("b", 5, _make_rectangle(10, 20, 512, 512)[::-1]),
        ("b", 6, [(1, 1), (5, 5)]),
    ],
    "patch_features": [
        *[(1, "a", 0, 0, [1.0] * 32)] * 2,
        (2, "a", 0, 0, [3.0] * 32),
        (3, "a", 0, 0, [10.0] * 32),
        (4, "a", 0, 0, [99.0] * 32),
        (9, "c", 0, 0, [nan] * 32),
    ],
    "patch_scores": [
        (1, "a", "coarse", 32, 0, 800.0),
        (2, "a", "coarse", 128, 32, 800.0),
        (3, "a", "coarse", 129, 0, 799.0),
        (4, "a", "coarse", 64, 0, inf),
        (11, "a", "dense", 32, 0, 800.0),
        (12, "a", "dense", 33, 0, -1.0),
        (13, "a", "dense", 96, 0, 900.0),
    ],
    "split_files": [
        ("tumor", 0, 0, "a", "b", "7"),
        ("tumor", 0, 1, "a", "c", "c"),
        ("tumor", 0, 2, "07"),
    ],
    "bag_outputs": [
        *[_make_output_row(1, "two", None, "val", 1, [0.25, 0.75], 2.0)] * 2,
        _make_output_row(2, "two", None, "val", 1, [0.5, 0.5]),
        _make_output_row(3, "two", None, "val", 0, [0.5, 0.5]),
        _make_output_row(4, "two", None, "test", 0, [0.75, 0.25]),
        _make_output_row(5, "three", None, "test", 0, [0.5, 0.25, 0.25]),
        _make_output_row(6, "three", None, "test", 1, [0.5, 0.375, 0.125]),
        *[_make_output_row(7, "two", 0, "train", 0, [0.5, 0.5], 1.0)] * 2,
        _make_output_row(8, "two", 0, "train", 0, [0.25, 0.75]),
        _make_output_row(9, "two", 0, "train", None, [0.5, 0.5]),
        *(
            _make_output_row(
                100 + n,
                "long",
                n,
                "val",
                0,
                [0.5, 0.5] if n in (3, 40, 70) else [0.25, 0.75],
            )
            for n in range(80)
        ),
    ],
}

# Each example is (query name, filter applied to the result, expected rows).
EXAMPLES = [
    (
        "build_slide_manifest",
        "true",
        [(f"{SCANS_DIR}/north/a.svs", "north", "a", "new")],
    ),
    ("manifest_totals", "true", [(3, 3, 1)]),
    (
        "list_source_slides",
        "true",
        [
            (
                f"{SCANS_DIR}/inbox/x.svs.y.svs.md5",
                "x.svs.y.svs.md5",
                "x.svs.y.svs",
                "x",
                "x.y.md5",
                False,
            )
        ],
    ),
    (
        "resolve_slide_paths",
        "true",
        [
            ("a", f"{SCANS_DIR}/north/a.svs", f"{SCANS_DIR}/north/a.svs", True),
            ("a", f"{SCANS_DIR}/inbox/a.SVS", f"{SCANS_DIR}/north/a.svs", True),
            ("b", None, f"{SCANS_DIR}/ridge/b.svs", False),
        ],
    ),
    (
        "resolve_process_parameters",
        "true",
        [
            ("a", -1, 8, 7, 4, False, 1, 1, 2, True, "four_pt", [1, 3], [], True),
            ("b", 1, 8, 4, 4, False, 1, 1, 2, True, "four_pt", [], None, False),
        ],
    ),
    (
        "choose_pyramid_levels",
        "true",
        [
            ("a", 2, 1, 64, False, 64, 1024, 512),
            ("b", 0, 0, 1, True, 512**2, 1024, 512),
        ],
    ),
    ("upgrade_legacy_entries", "true", [(1, "a", 3, 1), (3, "b", None, None)]),
    (
        "pending_feature_slides",
        "true",
        [
            ("a", 0, 4, 4, "already_exist"),
            ("b", 3, 0, 0, "to_extract"),
            ("c", 0, 1, 0, "unusable"),
            ("07", 0, 0, 0, "to_segment"),
        ],
    ),
    (
        "stage_timings",
        "stage != 'stitch'",
        [("segment", 2, 5, 2.5), ("patch", 1, 0, 0)],
    ),
    (
        "stream_ledger_upsert",
        "true",
        [("a", 2, 1, "tbp"), ("b", 3, 1, "tbp"), ("c", 4, 0, "processed")],
    ),
    (
        "prepare_dataset",
        "true",
        [
            ("tumor", "a", "p", 0),
            ("tumor", "b", "p", 1),
            ("subtype", "a", "p", 2),
            ("subtype", "b", "p", 0),
            ("subtype", "07", None, 1),
        ],
    ),
    (
        "vote_case_labels",
        "true",
        [("tumor", "p", 2, 1, 0), ("tumor", "q", 1, 0, 0), ("subtype", "p", 2, 2, 0)],
    ),
    (
        "class_summary",
        "true",
        [
            ("tumor", 0, 2, 1, 1, 0, 0),
            ("tumor", 1, 1, 1, 1, 0, 0),
            ("subtype", 0, 1, 1, 1, 0, 0),
            ("subtype", 1, 0, 0, 0, 0, 0),
            ("subtype", 2, 1, 0, 0, 0, 0),
        ],
    ),
    (
        "load_split_files",
        "true",
        [
            ("tumor", 0, "a", "p", 0, True, False, False, True),
            ("tumor", 0, "b", "p", 1, False, True, False, True),
            ("tumor", 0, "c", "q", 0, False, True, True, True),
        ],
    ),
    ("split_descriptors", "true", [("tumor", 0, N, 1, 1, 1), ("tumor", 0, T, 0, 1, 0)]),
    (
        "audit_split_leakage",
        "true",
        [
            ("tumor", 0, "slide", "c", False, True, True),
            ("tumor", 0, "case", "p", True, True, False),
            ("tumor", 0, "case", "q", False, True, True),
        ],
    ),
    (
        "contour_geometry",
        "true",
        [
            ("b", 0, 0, 0, 2049, 1025, 2_097_152, 1_235_008, 1024, 512),
            ("b", 5, 10, 20, 513, 513, 262_144, 262_144, 266, 276),
            ("b", 6, 1, 1, 5, 5, 0, 0, None, None),
        ],
    ),
    ("filter_contours", "true", [("b", 0, 1_235_008, [1, 2], 600_000)]),
    (
        "score_percentiles",
        "grid = 'coarse'",
        [
            (1, "a", "coarse", 250 / 3),
            (2, "a", "coarse", 250 / 3),
            (3, "a", "coarse", 100 / 3),
        ],
    ),
    (
        "dense_score_percentiles",
        "true",
        [(11, "a", 1, 2, 250 / 3), (12, "a", 0, 0, 0), (13, "a", 3, 0, 100)],
    ),
    (
        "top_attention_patches",
        "mode = 'reverse_topk'",
        [
            ("a", "reverse_topk", 0, 1, 32, 0, 250 / 3),
            ("a", "reverse_topk", 1, 2, 128, 32, 250 / 3),
        ],
    ),
    (
        "pool_saved_attention",
        "dim = 31",
        [("a", 31, 3, (1 + 3 + 10 * exp(-1)) / (2 + exp(-1)))],
    ),
    (
        "heat_cell_means",
        "cell_y >= 7 AND cell_x NOT BETWEEN 4 AND 8",
        [
            ("a", 1, 7, 1, 2 / 3),
            ("a", 2, 7, 2, 0.5),
            ("a", 3, 7, 3, 2 / 3),
            ("a", 9, 7, 2, 2 / 3),
            ("a", 10, 7, 1, 1),
        ],
    ),
    (
        "binarise_roi_heat",
        "true",
        [("a", 0, 0, 1, 1, True), ("a", 1, 0, 2, 1, False), ("a", 2, 0, 3, 2, True)],
    ),
    (
        "bag_losses",
        "output_id IN (1, 9)",
        [(1, log(4 / 3), log(1 + exp(1) / 3), 0.7 * log(4 / 3) + 0.6)],
    ),
    (
        "epoch_metrics",
        "split = 'train'",
        [("two", 0, 0, "train", 2, 1, 1.5 * log(2), 0.5, 1)],
    ),
    (
        "stream_training_monitor",
        "split = 'train'",
        [("two", 0, 0, "train", 0, 2, 1, 0.5)],
    ),
    ("early_stopping_epochs", "true", [("long", 0, 60, 40, 0.693147)]),
    (
        "per_class_accuracy",
        "run = 'two' AND y = 1",
        [("two", 0, "val", 1, 2, 1, 0.5), ("two", 0, "test", 1, 0, 0, None)],
    ),
    (
        "roc_curves",
        "run = 'two' AND class_no = 1",
        [
            ("two", 0, "val", 1, 1, 0.75, 1, 0, 0.5, 0),
            ("two", 0, "val", 1, 2, 0.5, 2, 1, 1, 1),
            ("two", 0, "test", 1, 1, 0.25, 0, 1, None, 1),
        ],
    ),
    (
        "fold_summary",
        "true",
        [("two", 0, 0.75, -1, 2 / 3, 1), ("three", 0, None, 0.75, None, 0.5)],
    ),
    ("multiclass_auc", "true", [("three", 0, "test", 2, 0.5, 1, None, 0.75, 6.5 / 8)]),
]


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("examples")
    for table_name, rows in INPUT_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), tables_dir / f"{table_name}.parquet"
        )
    return str(tables_dir)


@pytest.mark.parametrize(
    ("name", "shown", "expected"), EXAMPLES, ids=[name for name, _, _ in EXAMPLES]
)
def test_query_matches_worked_example(spark, example_dir, name, shown, expected):
    assert_rows_equal(
        get_query_registry()[name](spark, example_dir).where(shown),
        expected,
        tolerance=1e-6,
    )
