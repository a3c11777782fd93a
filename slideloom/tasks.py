"""Classification task definitions: label columns and their class mappings."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Task:
    """A classification task. A slide's class `y` is the index of its `label_column` value in `classes`.

    `ignored` lists known labels that map to no class (None means null); any other value is a data error. `vote` sets
    how slide classes are aggregated per case: "max" (one positive slide makes the case positive) or "majority".
    """

    name: str
    label_column: str
    classes: tuple[str, ...]
    ignored: tuple[str | None, ...] = ()
    vote: str = "max"

    def __post_init__(self) -> None:
        if self.vote not in ("max", "majority"):
            raise ValueError(f"unknown vote rule {self.vote!r}")
        if len(self.classes) < 2 or len(set(self.classes)) < len(self.classes):
            raise ValueError("a task needs two or more classes, all different")


TUMOR = Task(
    "tumor", "label", ("normal_tissue", "tumor_tissue"), ignored=("indeterminate",)
)
SUBTYPE = Task(
    "subtype",
    "subtype",
    ("subtype_1", "subtype_2", "subtype_3"),
    ignored=(None, "mixed"),
    vote="majority",
)
RECURRENCE = Task("recurrence", "label", ("no_recurrence", "recurrence"))

TASKS = {task.name: task for task in (TUMOR, SUBTYPE, RECURRENCE)}
SPLITS = ("train", "val", "test")
N_FOLDS = 10
