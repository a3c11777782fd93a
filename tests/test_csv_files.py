"""Tests that large CSV files are read in multiple partitions whenever splitting yields the same rows."""

from __future__ import annotations

import pytest

from slideloom.sources.csv_files import read_case_labels, read_csv
from tests.helpers import collect_tuples, session_settings

SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "2k"}
ONE_LINE_RECORDS = [
    '007,"a, ""b"""',
    ",",
    '"",""',
    " é , x ",
    "",
    "case_id,label",
    "short",
]


def _write_label_file(directory, lines, line_ending="\n") -> str:
    filler = [f"case-{n},recurrence" for n in range(300)]
    (directory / "labels.csv").write_bytes(
        line_ending.join(["case_id,label", *filler, *lines, *filler]).encode()
    )
    return str(directory / "labels.csv")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("lines", "is_split"),
    [
        (ONE_LINE_RECORDS, True),
        (['1,"two', 'lines"'], False),
        (['5" slide,"two', 'lines",x"'], False),
        (["  "], False),
    ],
)
def test_splits_only_files_with_single_line_records(
    spark, tmp_path, lines, is_split, ending
):
    path = _write_label_file(tmp_path, lines, ending)
    expected = collect_tuples(read_csv(spark, path))
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        df = read_csv(spark, path)
        assert collect_tuples(df) == expected
        assert (df.rdd.getNumPartitions() > 1) == is_split


def test_line_numbers_preserve_order_across_partitions(spark, tmp_path):
    path = _write_label_file(tmp_path, ONE_LINE_RECORDS)
    expected = collect_tuples(read_csv(spark, path))
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        assert (
            collect_tuples(
                read_case_labels(spark, path).orderBy("line_no").drop("line_no")
            )
            == expected
        )
