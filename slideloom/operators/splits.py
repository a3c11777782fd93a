"""Generation, parsing and leakage checks for train, validation and test splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.operators.dataset import (
    get_case_classes,
    get_slide_classes,
    list_task_classes,
)
from slideloom.operators.lookups import join_lookup
from slideloom.operators.ordering import number_rows, sampled_range_bucket, shuffle_rows
from slideloom.runtime import materialise
from slideloom.tasks import N_FOLDS, SPLITS, Task

_SPLIT_FLAG_EXPRS = [f"bool_or(split = '{split}') AS in_{split}" for split in SPLITS]
_SPLIT_COUNT_EXPRS = [f"count_if(split = '{split}') AS n_{split}" for split in SPLITS]


@dataclass(frozen=True)
class SplitConfig:
    """The number of independent folds, and the fractions of each class's cases used for validation and testing."""

    n_folds: int = N_FOLDS
    val_fraction: float = 0.1
    test_fraction: float = 0.1
    seed: int = 1

    def __post_init__(self) -> None:
        if self.n_folds < 1:
            raise ValueError("there must be at least one fold")
        if (
            min(self.val_fraction, self.test_fraction) < 0
            or self.val_fraction + self.test_fraction > 1
        ):
            raise ValueError(
                "the validation and test fractions must not be negative or add up to more than 1"
            )


def _split_size_sql(n_cases: str, fraction: float) -> str:
    """Return SQL for `n_cases * fraction`, rounded half to even. Decimal arithmetic keeps halfway values exact."""
    return f"bigint(bround({n_cases} * {fraction}BD))"


def summarise_classes(
    slides: DataFrame, tasks: Sequence[Task], config: SplitConfig
) -> DataFrame:
    """Count slides and cases per class, including empty classes, and the cases each split would receive."""
    slide_classes = get_slide_classes(slides.filter("case_id IS NOT NULL"), tasks)
    members = (
        list_task_classes(slides.sparkSession, tasks)
        .selectExpr("task", "y", "'class' AS kind")
        .union(slide_classes.selectExpr("task", "y", "'slide'"))
        .union(
            get_case_classes(slide_classes, tasks).selectExpr(
                "task", "case_y", "'case'"
            )
        )
    )
    counts = exprs(
        "count_if(kind = 'slide') AS n_slides", "count_if(kind = 'case') AS n_cases"
    )
    n_val = _split_size_sql("n_cases", config.val_fraction)
    n_test = _split_size_sql("n_cases", config.test_fraction)
    sizes = [
        f"n_cases - {n_val} - {n_test} AS n_train",
        f"{n_val} AS n_val",
        f"{n_test} AS n_test",
    ]
    return members.groupBy("task", "y").agg(*counts).selectExpr("*", *sizes)


def _shuffle_per_fold(cases: DataFrame, config: SplitConfig) -> DataFrame:
    fold_cases = cases.selectExpr(
        f"explode(sequence(0, {config.n_folds - 1})) AS fold", "case_id", "case_y"
    )
    return shuffle_rows(fold_cases, ["fold", "case_y"], "case_id", config.seed)


def generate_splits(cases: DataFrame, config: SplitConfig) -> DataFrame:
    """Assign every (case_id, case_y) a `split` in each `fold`, stratified by class."""
    n_val = _split_size_sql("group_size", config.val_fraction)
    n_test = _split_size_sql("group_size", config.test_fraction)
    split_sql = f"CASE WHEN position < {n_val} THEN 'val' WHEN position < {n_val} + {n_test} THEN 'test' ELSE 'train' END"
    return _shuffle_per_fold(cases, config).selectExpr(
        "fold", "case_id", "case_y", f"{split_sql} AS split"
    )


def generate_splits_with_fixed_test(
    cases: DataFrame, test_cases: DataFrame, config: SplitConfig
) -> DataFrame:
    """Split like `generate_splits`, using the cases whose `case_id` is in `test_cases` as a fixed test set.

    The validation fraction still applies to the whole class, so the validation set does not shrink as the test set grows.
    """
    val_sizes = cases.groupBy("case_y").agg(
        F.expr(f"{_split_size_sql('count(*)', config.val_fraction)} AS n_val")
    )
    test_cases = test_cases.select("case_id").distinct()
    train_val = join_lookup(
        _shuffle_per_fold(cases.join(test_cases, "case_id", "left_anti"), config),
        val_sizes,
        keys=["case_y"],
    )
    held_out = cases.join(test_cases, "case_id", "left_semi")
    return train_val.selectExpr(
        "fold", "case_id", "case_y", "if(position < n_val, 'val', 'train') AS split"
    ).union(
        held_out.selectExpr(
            f"explode(sequence(0, {config.n_folds - 1}))", "case_id", "case_y", "'test'"
        )
    )


def subsample_training_cases(
    case_splits: DataFrame, percents: Sequence[int], seed: int | None = None
) -> DataFrame:
    """Repeat the splits for each `percent`, keeping that percentage of each class's training cases.

    The rest are marked "unused". Cases are selected in ID order, or randomly if `seed` is given. Smaller samples are
    subsets of larger ones.
    """
    if not percents or not all(0 < percent <= 100 for percent in percents):
        raise ValueError("percents must lie between 1 and 100")
    case_splits = materialise(case_splits)
    group_keys = ["fold", "case_y", "split"]
    if seed is None:
        ordered = number_rows(
            case_splits,
            group_keys,
            sampled_range_bucket(case_splits, "case_id"),
            "case_id",
        )
    else:
        ordered = shuffle_rows(case_splits, group_keys, "case_id", seed)
    exploded = ordered.withColumn("percent", F.explode(F.lit(sorted(set(percents)))))
    split_sql = "if(split = 'train' AND position * 100 >= group_size * percent, 'unused', split) AS split"
    return exploded.selectExpr("percent", "fold", "case_id", "case_y", split_sql)


def unpivot_splits(
    wide_splits: DataFrame, fold_keys: Sequence[str] = ("task", "fold")
) -> DataFrame:
    """Unpivot ragged train, val and test columns into one (*fold_keys, split, slide_id) row per non-null cell."""
    return wide_splits.unpivot(
        list(fold_keys), list(SPLITS), "split", "slide_id"
    ).filter("slide_id IS NOT NULL")


def get_task_splits(split_files: DataFrame, task: Task) -> DataFrame:
    """Return the (fold, split, slide_id) assignments for one task in `split_files`."""
    return unpivot_splits(split_files.filter(F.col("task") == task.name), ["fold"])


def flag_splits(assignments: DataFrame, slide_classes: DataFrame) -> DataFrame:
    """Return split membership flags per task, fold and assigned slide, dropping slides without a class."""
    flags = (
        assignments.groupBy("task", "fold", "slide_id")
        .agg(*exprs(*_SPLIT_FLAG_EXPRS))
        .join(slide_classes, ["task", "slide_id"])
    )
    columns = [
        "task",
        "fold",
        "slide_id",
        "case_id",
        "y",
        "in_train",
        "in_val",
        "in_test",
    ]
    return flags.selectExpr(*columns, "in_train OR in_val AS in_train_or_val")


def assign_splits(assignments: DataFrame, slides: DataFrame, task: Task) -> DataFrame:
    """Resolve one task's split assignments into (fold, slide_id, split, y) rows for training.

    For a slide in several splits, the precedence is test, then val, then train, so no test slide leaks into training.
    """
    split_sql = (
        "CASE WHEN in_test THEN 'test' WHEN in_val THEN 'val' ELSE 'train' END AS split"
    )
    flags = assignments.groupBy("fold", "slide_id").agg(*exprs(*_SPLIT_FLAG_EXPRS))
    return flags.join(
        get_slide_classes(slides, [task], keep=()), "slide_id"
    ).selectExpr("fold", "slide_id", split_sql, "y")


def count_by_class(
    members: DataFrame, fold_keys: Sequence[str], tasks: Sequence[Task]
) -> DataFrame:
    """Count already deduplicated (task, *fold_keys, split, y) members per fold and class `label`.

    Empty classes get zeros. Members with a null `y` are not counted, but their fold still appears in the output.
    """
    keys = list(dict.fromkeys(["task", *fold_keys]))
    counts = (
        members.groupBy(*keys, "y")
        .agg(*exprs(*_SPLIT_COUNT_EXPRS))
        .withColumnRenamed("y", "member_y")
    )
    totals = exprs(
        *(f"sum(if(member_y = y, n_{split}, 0)) AS n_{split}" for split in SPLITS)
    )
    classes = F.coalesce(
        *(
            F.when(F.col("task") == task.name, F.lit(list(task.classes)))
            for task in tasks
        )
    )
    return (
        counts.select("*", F.posexplode(classes).alias("y", "label"))
        .groupBy(*fold_keys, "label")
        .agg(*totals)
    )


def describe_splits(
    split_files: DataFrame, slides: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Count distinct slides per task, fold, class and split, including empty folds."""
    assignments = split_files.unpivot(
        ["task", "fold"], list(SPLITS), "split", "slide_id"
    )
    members = assignments.distinct().join(
        get_slide_classes(slides, tasks, keep=()), ["task", "slide_id"], "left"
    )
    return count_by_class(members, ["task", "fold"], tasks)


def find_leaks(members: DataFrame, fold_keys: Sequence[str]) -> DataFrame:
    """Find slides and cases in more than one split of a fold, given (*fold_keys, split, slide_id, case_id) rows."""
    units = members.selectExpr(
        *fold_keys,
        "split",
        "stack(2, 'slide', slide_id, 'case', case_id) AS (kind, unit_id)",
    )
    flags = (
        units.filter("unit_id IS NOT NULL")
        .groupBy(*fold_keys, "kind", "unit_id")
        .agg(*exprs(*_SPLIT_FLAG_EXPRS))
    )
    return flags.filter("int(in_train) + int(in_val) + int(in_test) > 1")
