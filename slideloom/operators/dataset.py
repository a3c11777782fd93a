"""Cohort selection and class labels for slides and cases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.runtime import create_local_df
from slideloom.tasks import Task


def select_cohort(
    slides: DataFrame, allowed_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Keep slides that have an allowed value in every specified column."""
    for column, values in allowed_values.items():
        slides = slides.filter(F.col(column).isin(list(values)))
    return slides


def list_task_classes(spark: SparkSession, tasks: Sequence[Task]) -> DataFrame:
    """Return (task, y, label) for every class, so that reports can include empty classes."""
    rows = [
        (task.name, y, label) for task in tasks for y, label in enumerate(task.classes)
    ]
    return create_local_df(spark, rows, "task string, y int, label string")


def encode_labels(
    slides: DataFrame, tasks: Sequence[Task], keep: Sequence[str] = ("case_id",)
) -> DataFrame:
    """Return one row per task and slide, with the `keep` columns, the raw label `value` and its class index `y`.

    `y` is null for values that match no class. `unmapped` flags those that are not in the task's ignore list either.
    """
    label_columns = []
    for task in tasks:
        value = F.col(task.label_column)
        y = (
            F.nullif(F.array_position(F.lit(list(task.classes)), value), F.lit(0)) - 1
        ).cast("int")
        is_known = F.coalesce(
            value.isin(
                [label for label in (*task.classes, *task.ignored) if label is not None]
            ),
            F.lit(None in task.ignored),
        )
        label_columns += [F.lit(task.name), value, y, ~is_known]
    unpivoted = F.stack(F.lit(len(tasks)), *label_columns).alias(
        "task", "value", "y", "unmapped"
    )
    return slides.select("slide_id", *keep, unpivoted).distinct()


def get_slide_classes(
    slides: DataFrame, tasks: Sequence[Task], keep: Sequence[str] = ("case_id",)
) -> DataFrame:
    """Return one (task, slide_id, *keep, y) row for each slide that has a class in the task."""
    return (
        encode_labels(slides, tasks, keep)
        .filter("y IS NOT NULL")
        .select("task", "slide_id", *keep, "y")
    )


def aggregate_case_votes(slide_classes: DataFrame) -> DataFrame:
    """Compute `n_slides`, the highest class `y_max` and the most frequent class `y_majority` per task and case.

    Majority ties resolve to the lowest class index. Slides with a null `case_id` are excluded.
    """
    votes = (
        slide_classes.filter("case_id IS NOT NULL")
        .groupBy("task", "case_id", "y")
        .agg(F.expr("count(*) AS n_votes"))
    )
    return votes.groupBy("task", "case_id").agg(
        *exprs(
            "sum(n_votes) AS n_slides",
            "max(y) AS y_max",
            "max_by(y, struct(n_votes, -y)) AS y_majority",
        )
    )


def get_case_classes(slide_classes: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Return (task, case_id, case_y) using each task's voting rule."""
    uses_max_vote = F.col("task").isin(
        [task.name for task in tasks if task.vote == "max"]
    )
    case_y = F.when(uses_max_vote, F.col("y_max")).otherwise(F.col("y_majority"))
    return aggregate_case_votes(slide_classes).select(
        "task", "case_id", case_y.alias("case_y")
    )
