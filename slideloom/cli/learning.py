"""Subcommands for dataset splitting, training, evaluation and inference."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from slideloom.cli import options as opt
from slideloom.cli.options import command, named_values, option, boolean_option
from slideloom.functions.vectors import LOSS_MARGINS
from slideloom.operators.local_steps import LocalSteps
from slideloom.operators.splits import SplitConfig
from slideloom.operators.training import OPTIMISERS, TrainingSettings
from slideloom.operators.training_logs import get_final_predictions
from slideloom.plans import evaluation, training
from slideloom.plans.catalogue import label_cohort
from slideloom.plans.inference import classify_from_pixels, infer_work_list
from slideloom.plans.pixel_study import study_from_pixels
from slideloom.plans.splitting import create_splits
from slideloom.settings import load_settings, parse_value, apply_overrides
from slideloom.sources.checkpoints import load_network
from slideloom.sources.preset_files import read_preset
from slideloom.sources.studies import StudyResults
from slideloom.sources.tables import FEATURE_DIM, read_table
from slideloom.tasks import N_FOLDS

_N_FOLDS = option(
    "--n-folds", "number of folds of the study", type=int, default=N_FOLDS
)
_COLUMN_VALUES = {
    "type": named_values,
    "action": "append",
    "default": [],
    "metavar": "NAME=A,B",
}
_BAG_INPUT_OPTIONS = (
    opt.DATA,
    opt.FEATURES,
    opt.SLIDES,
    opt.SPLIT_FILES,
    opt.TASK,
    opt.OUTPUT,
)
_FRACTION_OPTIONS = (
    option(
        "--val-fraction",
        "share of each class's cases that validate",
        type=float,
        default=0.1,
    ),
    option(
        "--test-fraction",
        "share of each class's cases that test",
        type=float,
        default=0.1,
    ),
)
_TRAINING_OPTIONS = (
    option(
        "--recipe", "kind of model", choices=training.RECIPES, default="single_branch"
    ),
    option(
        "--name",
        "name of the experiment and its saved model (default: <task>_<recipe>)",
    ),
    option("--loss", "slide-level loss", choices=LOSS_MARGINS, default="ce"),
    option("--optimiser", "optimiser", choices=OPTIMISERS, default="adam"),
    option(
        "--epochs",
        "the most epochs to train",
        type=int,
        default=TrainingSettings.max_epochs,
    ),
    boolean_option(
        "--early-stopping",
        "end when validation stops improving, and keep the best weights",
    ),
    opt.SEED,
    *opt.SETTINGS_OPTIONS,
    option(
        "--sweep",
        "train every combination of these values of a setting",
        **_COLUMN_VALUES,
    ),
    opt.FOLDS,
    _N_FOLDS,
    option(
        "--steps-per-epoch",
        "random batches that each epoch cuts the training slides into",
        type=int,
        default=1,
    ),
    option(
        "--draws",
        "take many local steps in each epoch, on slides drawn so",
        choices=("balanced", "shuffled"),
    ),
    option(
        "--batch-size", "draws in a local step", type=int, default=LocalSteps.batch_size
    ),
    option(
        "--slides-per-worker",
        "slides between averagings",
        type=int,
        default=LocalSteps.slides_per_worker,
    ),
)
_WIDTH = option("--width", "features per patch", type=int, default=FEATURE_DIM)


@command(
    opt.DATA,
    opt.SLIDES,
    opt.TASK,
    opt.OUTPUT,
    option(
        "--where",
        "keep slides with one of these values in the column",
        **_COLUMN_VALUES,
    ),
    option("--strict", "fail on a label that cannot be mapped", action="store_true"),
)
def dataset(spark: SparkSession, args: Namespace) -> None:
    """Select a cohort and encode its labels."""
    label_cohort(
        opt.load_slides_from_args(spark, args),
        [args.task],
        dict(args.where),
        args.output,
        args.strict,
    )


@command(
    opt.DATA,
    opt.SLIDES,
    opt.TASK,
    opt.OUTPUT,
    _N_FOLDS,
    *_FRACTION_OPTIONS,
    option(
        "--percents",
        "also thin the training cases to these percentages",
        type=int,
        nargs="+",
    ),
    option(
        "--hold-out",
        "always test on the cases with one of these values in the column",
        **_COLUMN_VALUES,
    ),
    opt.SEED,
)
def splits(spark: SparkSession, args: Namespace) -> None:
    """Create train, validation and test splits, stratified by class and grouped by case."""
    split_config = SplitConfig(
        args.n_folds, args.val_fraction, args.test_fraction, args.seed
    )
    create_splits(
        opt.load_slides_from_args(spark, args),
        args.task,
        split_config,
        args.output,
        args.percents,
        dict(args.hold_out),
    )


def _build_experiments(args: Namespace) -> dict[str, TrainingSettings]:
    overrides = {"objective.bag_loss": args.loss, "optimiser": args.optimiser}
    overrides |= {"max_epochs": args.epochs, "seed": args.seed}
    defaults = apply_overrides(
        training.RECIPES[args.recipe],
        overrides | ({} if args.early_stopping else {"stopping": None}),
    )
    settings = load_settings(defaults, args.settings, args.overrides)
    if args.sweep:
        return training.parameter_grid(
            settings, {name: [*map(parse_value, values)] for name, values in args.sweep}
        )
    return {args.name or f"{args.task.name}_{args.recipe}": settings}


def _build_study(args: Namespace) -> training.Study:
    local_steps = LocalSteps(
        args.batch_size, args.draws == "balanced", args.slides_per_worker, args.seed
    )
    study_config = training.Study(
        args.task, args.folds or tuple(range(args.n_folds)), args.n_folds
    )
    return replace(
        study_config,
        steps_per_epoch=args.steps_per_epoch,
        local_steps=local_steps if args.draws else None,
    )


@command(*_BAG_INPUT_OPTIONS, *_TRAINING_OPTIONS, _WIDTH, opt.CHECKPOINTS)
def train(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate a model or run a hyperparameter sweep. Skips folds already in the output with the same inputs."""
    experiments = _build_experiments(args)
    study_config = replace(_build_study(args), feature_width=args.width)
    inputs = (
        opt.load_features_from_args(spark, args),
        opt.load_slides_from_args(spark, args),
        opt.load_splits_from_args(spark, args),
    )
    checkpoints_df = (
        opt.load_checkpoints_from_args(spark, args)
        if any(settings.start_from for settings in experiments.values())
        else None
    )
    results = training.run_study(
        *inputs, study_config, experiments, args.output, checkpoints_df
    )
    results.summary().orderBy("experiment", "fold").show(100, truncate=False)


@command(
    opt.DATA,
    opt.SLIDES,
    opt.TASK,
    opt.OUTPUT,
    *opt.EXTRACTION_OPTIONS,
    *_FRACTION_OPTIONS,
    *_TRAINING_OPTIONS,
)
def study(spark: SparkSession, args: Namespace) -> None:
    """Run an end-to-end study from slide images and labels: segment, patch, encode, split by case, train and evaluate."""
    tables = read_table(spark, args.data, "slide_tiles"), opt.load_slides_from_args(
        spark, args
    )
    split_config = SplitConfig(
        args.n_folds, args.val_fraction, args.test_fraction, args.seed
    )
    configs = (
        opt.build_extraction_from_args(spark, args),
        split_config,
        _build_study(args),
        _build_experiments(args),
    )
    study_from_pixels(*tables, *configs, args.output).results.summary().orderBy(
        "experiment", "fold"
    ).show(100, False)


@command(
    *_BAG_INPUT_OPTIONS,
    opt.CHECKPOINTS,
    opt.MODEL,
    option("--steps", "number of updates", type=int, default=10),
)
def continue_training(spark: SparkSession, args: Namespace) -> None:
    """Resume training from each fold's checkpoint using full-batch gradient descent with momentum."""
    inputs = (
        opt.load_features_from_args(spark, args),
        opt.load_slides_from_args(spark, args),
        opt.load_splits_from_args(spark, args),
    )
    checkpoints_df = opt.load_checkpoints_from_args(spark, args)
    training.continue_training(
        *inputs, checkpoints_df, args.task, args.model, args.steps, args.output
    ).show(200)


@command(
    *_BAG_INPUT_OPTIONS,
    opt.CHECKPOINTS,
    opt.MODEL,
    option(
        "--split",
        "slides to evaluate on",
        choices=("train", "val", "test", "all"),
        default="test",
    ),
    opt.FOLDS,
    _N_FOLDS,
    option(
        "--by",
        "report separately by these columns of the slides",
        nargs="+",
        default=(),
    ),
    option("--micro", "also report the micro-averaged AUC", action="store_true"),
)
def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate each fold's saved model, and write predictions and a summary."""
    eval_config = evaluation.Evaluation(
        args.task,
        args.model,
        args.split,
        args.folds,
        args.n_folds,
        (*args.by,),
        args.micro,
    )
    splits_df = None if args.split == "all" else opt.load_splits_from_args(spark, args)
    inputs = (
        opt.load_features_from_args(spark, args),
        opt.load_slides_from_args(spark, args),
        splits_df,
        opt.load_checkpoints_from_args(spark, args),
    )
    evaluation.evaluate(*inputs, eval_config, args.output).orderBy("fold").show(100)


@command(
    option(
        "--results",
        "output of `train` or `study`, or a data folder with `bag_outputs`",
        required=True,
    ),
    opt.OUTPUT,
    option(
        "--sensitivity",
        "least sensitivity on the validation slides (default: best Youden index)",
        type=float,
    ),
    option("--confidence", "level of the AUC's interval", type=float, default=0.95),
)
def decide(spark: SparkSession, args: Namespace) -> None:
    """Select decision thresholds on the validation set and report test metrics with the AUC and its confidence interval."""
    results = StudyResults(spark, args.results)
    if results.runs.versions():
        predictions_df = results.predictions().withColumnRenamed("experiment", "run")
    else:
        predictions_df = get_final_predictions(
            read_table(spark, args.results, "bag_outputs")
        )
    report_df = evaluation.report_decisions(
        predictions_df, args.output, args.sensitivity, args.confidence
    )
    report_df.orderBy("run", "fold", "class_no").show(100)


@command(
    opt.DATA,
    opt.FEATURES,
    opt.WORK_LIST,
    opt.TASK,
    opt.CHECKPOINTS,
    opt.MODEL,
    opt.FOLD,
    opt.OUTPUT,
)
def infer(spark: SparkSession, args: Namespace) -> None:
    """Rank the predicted classes for each pending slide and store its attention map."""
    inputs = (
        opt.load_work_list_from_args(spark, args),
        opt.load_features_from_args(spark, args),
        opt.load_checkpoints_from_args(spark, args),
    )
    infer_work_list(*inputs, args.task, args.model, args.fold, args.output)


@command(
    opt.DATA,
    opt.CHECKPOINTS,
    opt.MODEL,
    opt.FOLD,
    opt.PRESET,
    *opt.ENCODER_OPTIONS,
    opt.OUTPUT,
)
def classify(spark: SparkSession, args: Namespace) -> None:
    """Classify slides from raw images: segment, patch, encode and predict."""
    tiles_df = read_table(spark, args.data, "slide_tiles")
    encoder = opt.build_encoder_from_args(spark, args)
    network = load_network(
        opt.load_checkpoints_from_args(spark, args), args.model, args.fold
    )
    classify_from_pixels(
        tiles_df, encoder, network, args.output, read_preset(spark, args.preset)
    ).show()


COMMANDS = (
    dataset,
    splits,
    train,
    study,
    continue_training,
    evaluate,
    decide,
    infer,
    classify,
)
