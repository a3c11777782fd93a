"""Tests for AUC confidence intervals and decision thresholds against hand-computed examples."""

from __future__ import annotations

from urllib.parse import unquote

import pytest

from slideloom.cli import main
from slideloom.operators.metrics import (
    auc_intervals,
    find_best_thresholds,
    rates_at_thresholds,
)
from slideloom.runtime import create_local_df
from tests.helpers import assert_rows_equal, read_csv_rows, run_reference_sql

# Run name -> (positive scores, negative scores).
RUNS = {
    "mixed": ([0.9, 0.6, 0.3], [0.6, 0.1]),
    "perfect": ([0.9, 0.8], [0.2, 0.2]),
    "alternating": ([0.9, 0.5], [0.7, 0.1]),
    "one positive": ([0.5], [0.1, 0.9]),
    "no negative": ([0.5, 0.6], []),
}


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (run, score, i == 0)
        for run, class_scores in RUNS.items()
        for i in (0, 1)
        for score in class_scores[i]
    ]
    return create_local_df(spark, rows, "run string, score double, positive boolean")


def test_auc_intervals_use_delong_standard_error(scored):
    # The DeLong placement values for "mixed" are 1, 3/4 and 1/2 for the positives, and 1/2 and 1 for the negatives.
    mixed_se = (1 / 16 / 3 + 1 / 8 / 2) ** 0.5
    alternating_se = (1 / 8) ** 0.5
    z = 1.2815515655446004
    expected = [
        ("mixed", 3, 2, 0.75, mixed_se, 0.75 - z * mixed_se, 1),
        ("perfect", 2, 2, 1, 0, 1, 1),
        ("alternating", 2, 2, 0.75, alternating_se, 0.75 - z * alternating_se, 1),
        ("one positive", 1, 2, 0.5, None, None, None),
        ("no negative", 2, 0, None, None, None, None),
    ]
    assert_rows_equal(auc_intervals(scored, ["run"], confidence=0.8), expected)


def test_selects_thresholds_by_youden_index_or_min_sensitivity(scored):
    youden_thresholds = {
        "mixed": 0.3,
        "perfect": 0.8,
        "alternating": 0.9,
        "one positive": 0.5,
    }
    assert_rows_equal(find_best_thresholds(scored, ["run"]), youden_thresholds.items())
    sensitivity_thresholds = youden_thresholds | {"mixed": 0.6, "alternating": 0.5}
    assert_rows_equal(
        find_best_thresholds(scored, ["run"], least_sensitivity=0.6),
        sensitivity_thresholds.items(),
    )


def test_score_equal_to_threshold_is_predicted_positive(spark, scored):
    thresholds = create_local_df(
        spark, [("mixed", 0.6), ("no negative", 0.6)], "run string, threshold double"
    )
    expected = [
        ("mixed", 0.6, 2, 1, 1, 1, 2 / 3, 0.5),
        ("no negative", 0.6, 1, 0, 1, 0, 0.5, None),
    ]
    assert_rows_equal(rates_at_thresholds(scored, thresholds, ["run"]), expected)


def test_decide_command_reports_logged_runs(spark, awkward_dir, tmp_path):
    main(["decide", "--results", awkward_dir, "--output", str(tmp_path)])
    records = read_csv_rows(tmp_path)
    assert len(records) == sum(
        row[2] == "test"
        for row in run_reference_sql(awkward_dir, "auc_confidence_intervals")[1]
    )
    int_columns = ("fold", "class_no", "tp", "fp", "fn", "tn")
    actual = [
        (unquote(record["run"]), *(int(record[name]) for name in int_columns))
        for record in records
        if record["threshold"]
    ]
    assert actual
    assert_rows_equal(
        actual,
        [
            row[:3] + row[4:8]
            for row in run_reference_sql(awkward_dir, "choose_decision_thresholds")[1]
        ],
    )


def test_decide_command_reports_study_results(spark, awkward_dir, tmp_path):
    main(
        [
            "train",
            "--data",
            awkward_dir,
            "--output",
            f"{tmp_path}/study",
            "--task=tumor",
            "--folds=0",
            "--epochs=1",
        ]
    )
    main(
        [
            "decide",
            "--results",
            f"{tmp_path}/study",
            "--output",
            f"{tmp_path}/report",
            "--sensitivity=1",
        ]
    )
    actual = sorted(
        (record["run"], record["fold"], record["class_no"])
        for record in read_csv_rows(tmp_path / "report")
    )
    assert actual == [("tumor_single_branch", "0", class_no) for class_no in "01"]
