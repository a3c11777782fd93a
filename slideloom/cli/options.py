"""Shared CLI options and helpers for declaring subcommands."""

from __future__ import annotations

from argparse import ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable
from pkgutil import resolve_name
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from slideloom.operators.bags import to_patch_features
from slideloom.operators.encoders import (
    DEFAULT_ENCODER,
    ENCODER_KINDS,
    NORMALISATIONS,
    Encoder,
    EncoderChoice,
    build_encoder,
)
from slideloom.operators.patching import (
    PATCH_SIZE,
    TISSUE_TESTS,
    PatchGrid,
    ShareTest,
    TissueTest,
)
from slideloom.operators.splits import get_task_splits
from slideloom.plans.extraction import Extraction
from slideloom.presets import PRESETS
from slideloom.sources.csv_files import read_dataset, read_process_list
from slideloom.sources.feature_store import FeatureStore
from slideloom.sources.preset_files import read_preset
from slideloom.sources.slide_store import SlideStore
from slideloom.sources.split_files import read_wide_splits
from slideloom.sources.studies import StudyResults
from slideloom.sources.tables import read_table
from slideloom.tasks import TASKS, Task

CommandHandler = Callable[[SparkSession, Namespace], None]


class Option(NamedTuple):
    """Arguments for a single `add_argument` call."""

    name: str
    details: dict[str, Any]


class Command(NamedTuple):
    """A CLI subcommand. The handler's docstring is used as its help text."""

    name: str
    options: tuple[Option, ...]
    run: CommandHandler


def option(name: str, help_text: str, **kwargs: Any) -> Option:
    """Declare an option or positional argument."""
    return Option(name, {"help": help_text, **kwargs})


def boolean_option(name: str, help_text: str) -> Option:
    """Declare a flag that defaults to True and is disabled with `--no-<name>`."""
    return option(name, help_text, action=BooleanOptionalAction, default=True)


def command(*options: Option) -> Callable[[CommandHandler], Command]:
    """Return a decorator that turns a handler function into a subcommand named after it."""
    return lambda handler: Command(handler.__name__.replace("_", "-"), options, handler)


def named_values(text: str) -> tuple[str, list[str]]:
    """Parse "name=a,b,c" into a name and a list of values."""
    name, _, values = text.partition("=")
    if not (name and values):
        raise ArgumentTypeError(f"{text!r} is not of the form name=value,value")
    return name, values.split(",")


def _task(text: str) -> Task:
    if text in TASKS:
        return TASKS[text]
    column, classes = named_values(text)
    return Task(
        column, column, tuple(classes), vote="max" if len(classes) == 2 else "majority"
    )


def _tissue_test(text: str) -> str | TissueTest | ShareTest:
    if text.replace(".", "", 1).isdigit():
        return ShareTest.at_least(float(text))
    if "tissue_share" in text and ":" not in text:
        return ShareTest(text)
    return text if text in TISSUE_TESTS else resolve_name(text)


def _fold_range(text: str) -> tuple[int, ...]:
    first, _, last = text.partition("-")
    if not (folds := tuple(range(int(first), int(last or first) + 1))):
        raise ArgumentTypeError(f"{text!r} names no fold")
    return folds


DATA = option("--data", "folder of the input tables", required=True)
OUTPUT = option(
    "--output", "folder to write to; nothing in it is overwritten", required=True
)
TASK = option(
    "--task",
    f"{', '.join(TASKS)}, or column=class0,class1,...",
    type=_task,
    required=True,
)
FOLDS = option(
    "--folds", "one fold, or a range such as 3-5 (default: all)", type=_fold_range
)
SEED = option("--seed", "fixes the random draws", type=int, default=1)
SKIP_EXISTING = boolean_option(
    "--skip", "skip slides that the output holds already with the same settings"
)
PRESET = option(
    "--preset",
    f"a preset file, or one of {', '.join(PRESETS)}",
    default="small_specimen",
)
SLIDES = option("--slides", "data set list as CSV, instead of the table `slides`")
WORK_LIST = option(
    "--work-list",
    "work list or saved ledger as CSV, instead of the table `process_list`",
)
SPLIT_FILES = option(
    "--splits",
    "folder of wide split files (of one percent), instead of the table `split_files`",
)
CHECKPOINTS = option(
    "--checkpoints",
    "output of `train` or `continue-training`, instead of the table `checkpoints`",
)
FEATURES = option(
    "--features",
    "output of `features` or `publish`, instead of the table `patch_features`",
)
SCAN_MANIFEST = option(
    "--manifest",
    "read patches from this manifest's scan files, instead of from `slide_tiles`",
)
MODEL = option("--model", "name of the saved model", required=True)
FOLD = option("--fold", "fold of the saved model", type=int, default=0)
TISSUE_TEST = option(
    "--test",
    f"{', '.join(TISSUE_TESTS)}; a least tissue share such as 0.6; SQL over tissue_share, x and y; or module:name",
    type=_tissue_test,
)
GRID_OPTIONS = (
    option(
        "--patch-size",
        "side of a patch in pixels of its level",
        type=int,
        default=PATCH_SIZE,
    ),
    option(
        "--step",
        "distance between patches in pixels of their level",
        type=int,
        default=PATCH_SIZE,
    ),
    option(
        "--level", "pyramid level that the patches are meant for", type=int, default=0
    ),
)
SETTINGS_OPTIONS = (
    option("--settings", "settings file: .json, .toml or .yaml"),
    option(
        "--set",
        "override one setting",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        dest="overrides",
    ),
)
ENCODER_OPTIONS = (
    option(
        "--encoder",
        "kind of encoder",
        choices=ENCODER_KINDS,
        default=DEFAULT_ENCODER.kind,
    ),
    option(
        "--encoder-weights",
        "its saved model, or its ONNX file",
        default=DEFAULT_ENCODER.weights,
    ),
    option(
        "--normalisation",
        "its input scaling",
        choices=NORMALISATIONS,
        default=DEFAULT_ENCODER.normalisation,
    ),
    option(
        "--input-side",
        "side of an ONNX encoder's input",
        type=int,
        default=DEFAULT_ENCODER.input_side,
    ),
)
EXTRACTION_OPTIONS = (
    PRESET,
    TISSUE_TEST,
    *ENCODER_OPTIONS,
    option(
        "--whole-only",
        "fail a slide that has a damaged or absent tile",
        action="store_true",
    ),
)


def load_slides_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load slide metadata from `--slides`, falling back to `--data`."""
    if args.slides:
        return read_dataset(spark, args.slides, [args.task.label_column])
    return read_table(spark, args.data, "slides")


def load_features_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load patch features from `--features`, falling back to `--data`."""
    if not args.features:
        return read_table(spark, args.data, "patch_features")
    slide_store = SlideStore(spark, args.features)
    if slide_store.is_empty():
        return FeatureStore(spark, args.features).bags().drop("source")
    return to_patch_features(slide_store.read())


def load_work_list_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the work list from `--work-list`, falling back to `--data`."""
    return (
        read_process_list(spark, args.work_list)
        if args.work_list
        else read_table(spark, args.data, "process_list")
    )


def load_splits_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load (fold, split, slide_id) rows from `--splits`, falling back to `--data`."""
    if args.splits:
        return read_wide_splits(spark, args.splits)
    return get_task_splits(read_table(spark, args.data, "split_files"), args.task)


def load_checkpoints_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load model weights from `--checkpoints`, falling back to `--data`."""
    checkpoint_dir = args.checkpoints or args.data
    results = StudyResults(spark, checkpoint_dir)
    return (
        results.checkpoints()
        if results.runs.versions()
        else read_table(spark, checkpoint_dir, "checkpoints")
    )


def build_encoder_from_args(spark: SparkSession, args: Namespace) -> Encoder:
    """Build the encoder from the `ENCODER_OPTIONS` arguments."""
    encoder_config = EncoderChoice(
        args.encoder, args.encoder_weights, args.normalisation, args.input_side
    )
    return build_encoder(spark, args.data, encoder_config)


def build_extraction_from_args(spark: SparkSession, args: Namespace) -> Extraction:
    """Build the feature extraction config from the `EXTRACTION_OPTIONS` arguments."""
    grid = PatchGrid(test=args.test) if args.test else None
    return Extraction(
        build_encoder_from_args(spark, args),
        read_preset(spark, args.preset),
        grid,
        args.whole_only,
    )
