"""Generate attention maps, sampled patches and heatmap images from slide images, contours and a saved model.

Each stage is a `SlideStore` under the output directory, keyed by all of its dependencies: contours, encoder, weights
and settings. A rerun recomputes only the stages and slides whose dependencies have changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.kernels.network import Network
from slideloom.operators.blocks import (
    IMAGE_COLUMNS,
    build_image_blocks,
    get_image_metadata,
)
from slideloom.operators.encoders import (
    DEFAULT_ENCODER,
    Encoder,
    EncoderChoice,
    encode_pictures,
)
from slideloom.operators.heatmaps import (
    HeatmapStyle,
    add_heat,
    crop_and_resize_images,
    build_heatmap_canvas,
    render_tiles,
)
from slideloom.operators.images import blocks_to_tiles
from slideloom.operators.inference import (
    select_predicted_attention,
    predict_from_scores,
    score_patches,
    with_ranked_classes,
)
from slideloom.operators.lookups import join_lookup
from slideloom.operators.patching import (
    PATCH_SIZE,
    PatchGrid,
    get_level_scales,
    contours_to_patches,
)
from slideloom.operators.pictures import cut_pictures
from slideloom.operators.scores import (
    TOPK_SORT_SIGNS,
    clip_to_roi,
    select_topk_patches,
    with_reference_percentiles,
    sample_percentile_range,
    with_percentiles,
)
from slideloom.runtime import create_local_df, materialise, run_concurrently
from slideloom.settings import flatten
from slideloom.sources.chunks import staged_once
from slideloom.sources.csv_files import write_csv, write_run_settings
from slideloom.sources.scans import (
    ScanOpener,
    open_scan,
    read_patch_images,
    get_scan_paths,
)
from slideloom.sources.slide_store import FAULT_SCHEMA, SlideStore, with_digest
from slideloom.sources.versions import VersionedFolder
from slideloom.tasks import TASKS

# Attention scores within this tolerance come from identical patch images and are ranked as ties.
SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PatchSampleSpec:
    """How to sample `k` patches per slide: "topk", "reverse_topk", or randomly from a percentile "range"."""

    name: str = "most_attended"
    mode: str = "topk"
    k: int = 15
    low: float = 45
    high: float = 55
    seed: int = 1

    def __post_init__(self) -> None:
        if self.mode not in (*TOPK_SORT_SIGNS, "range"):
            raise ValueError(f"unknown sampling mode {self.mode!r}")


@dataclass(frozen=True)
class HeatmapSettings:
    """Configuration for a heatmap run.

    Attributes:
        task, model, fold: identify the saved network and the task that provides its class names.
        classes: the network's class names, for a task that is not built in.
        encoder: the encoder that extracts features from patch images.
        patch_size, patch_level, custom_downsample: the patch side length in pixels at a pyramid level, after
            additional downsampling. These should match the values used to train the network.
        vis_level: the render level for work list entries that specify none; a negative value defers to the preset.
        use_roi: restrict dense maps and samples to the work list's regions of interest.
        overlap: the overlap fraction between adjacent patches of the dense grid.
        shift_points: test four points around a patch's centre for tissue, rather than the centre alone.
        rank_among_coarse: rank dense scores against the slide's coarse scores, rather than against each other.
        dense: also generate the dense map; the coarse map is always generated.
        save_original: store the original image alongside the heatmaps.
        samples: the patch samples to extract.
        style: the rendering style. Its patch size and overlap are overridden by the settings above.
    """

    task: str = "subtype"
    model: str = "subtype_multi"
    fold: int = 0
    classes: tuple[str, ...] = ()
    encoder: EncoderChoice = DEFAULT_ENCODER
    patch_size: int = PATCH_SIZE
    patch_level: int = 0
    custom_downsample: int = 1
    vis_level: int = -1
    use_roi: bool = False
    overlap: float = 0.5
    shift_points: bool = True
    rank_among_coarse: bool = True
    dense: bool = True
    save_original: bool = True
    samples: tuple[PatchSampleSpec, ...] = (PatchSampleSpec(),)
    style: HeatmapStyle = field(default_factory=HeatmapStyle)

    def __post_init__(self) -> None:
        if self.patch_level < 0 or self.custom_downsample < 1:
            raise ValueError(
                "patch_level must not be negative, and custom_downsample must be at least 1"
            )

    def class_names(self) -> tuple[str, ...]:
        """Return `classes` if set, otherwise the task's class names."""
        if not (self.classes or self.task in TASKS):
            raise ValueError(
                f"name the classes of task {self.task!r}, or choose from {sorted(TASKS)}"
            )
        return self.classes or TASKS[self.task].classes

    def grid(self, overlap: float) -> PatchGrid:
        """Return the patch grid with the given overlap."""
        return PatchGrid.overlapping(overlap, self.patch_size, self.shift_points)


class HeatmapInputs(NamedTuple):
    """Inputs to a heatmap run.

    Attributes:
        rois: if given, dense maps and samples are restricted to each slide's region of interest.
        manifest: if given, patches are read from its scan files instead of from tiles.
        pyramids: each slide's `levels`; required for a patch level above 0.
        patch_tiles: the tiles to extract patches from, if their level differs from the `tiles` used for rendering.
        labels: if given, each slide's true `label` is reported, and its images and samples are grouped by it.
    """

    tiles: DataFrame
    contours: DataFrame
    encoder: Encoder
    network: Network
    rois: DataFrame | None = None
    manifest: DataFrame | None = None
    opener: ScanOpener = open_scan
    pyramids: DataFrame | None = None
    patch_tiles: DataFrame | None = None
    labels: DataFrame | None = None


class AttentionResult(NamedTuple):
    """Per-slide predictions, with coarse and dense attention from the predicted class's branch.

    Slides with unreadable scans have no prediction or attention and are listed in `faults`.
    """

    predictions: DataFrame
    coarse: DataFrame
    dense: DataFrame | None
    faults: DataFrame


class RenderedHeatmaps(NamedTuple):
    """Stored heatmap tiles: `whole` at full size, and `finished` after cropping and resizing."""

    whole: DataFrame
    finished: DataFrame


def store_heatmaps(
    canvas: DataFrame,
    ranked_patches: DataFrame,
    images: DataFrame,
    style: HeatmapStyle,
    output: str,
    rois: DataFrame | None = None,
) -> RenderedHeatmaps:
    """Render (slide_id, x, y, percentile) patches on a canvas from `build_heatmap_canvas` and store the tiles.

    The values in `images` must change whenever a slide's patches or canvas change. If it has a `label` column, the
    files are grouped by label. When cropping or resizing, the full-size images are kept in `<output>/whole`.
    """
    spark = canvas.sparkSession
    group_cols = [name for name in images.columns if name == "label"]

    def render(pending_canvas: DataFrame, pending_patches: DataFrame) -> DataFrame:
        return render_tiles(
            add_heat(pending_canvas, pending_patches, images, style), style
        )

    full_size_style = replace(style, shrink_factor=1, max_size=None)
    store = SlideStore(spark, output, grouped_by=group_cols)
    if rois is None and style == full_size_style:
        full_size = store.update(images, render, canvas, ranked_patches, settings=style)
        return RenderedHeatmaps(full_size, full_size)
    full_size = SlideStore(spark, f"{output}/whole").update(
        images, render, canvas, ranked_patches, settings=full_size_style
    )

    def crop_and_resize(pending_tiles: DataFrame) -> DataFrame:
        return pending_tiles.limit(0).unionByName(
            crop_and_resize_images(pending_tiles, style, rois), allowMissingColumns=True
        )

    return RenderedHeatmaps(
        full_size,
        store.update(
            _left_join_optional(images, rois),
            crop_and_resize,
            full_size,
            settings=[style, "fitted"],
        ),
    )


def render_scores(
    scores: DataFrame,
    tiles: DataFrame,
    contours: DataFrame,
    style: HeatmapStyle,
    output: str,
    rois: DataFrame | None = None,
) -> DataFrame:
    """Render and store heatmaps of one grid's finite scores. If a slide has a `roi`, only that is ranked and shown."""
    visible_scores = scores if rois is None else clip_to_roi(scores, rois)
    images = materialise(
        with_digest(
            with_digest(get_image_metadata(tiles), contours, "outlines"),
            visible_scores,
            "scores",
        )
    )
    canvas = build_heatmap_canvas(tiles, contours, style)
    return store_heatmaps(
        canvas, with_percentiles(visible_scores), images, style, output, rois
    ).finished


def _left_join_optional(slides: DataFrame, known: DataFrame | None) -> DataFrame:
    return slides if known is None else slides.join(known, "slide_id", "left")


class _HeatmapJob:
    """The stages of one run. `images` holds each slide's image metadata, patch `footprint` and contour hash.

    Staged copies of inputs shared between stages are kept until `exit_stack` is closed.
    """

    def __init__(
        self,
        inputs: HeatmapInputs,
        settings: HeatmapSettings,
        output: str,
        exit_stack: ExitStack,
    ) -> None:
        self.inputs = inputs
        self.settings = settings
        self.output = output
        self.spark = inputs.tiles.sparkSession
        self.source = inputs.tiles if inputs.patch_tiles is None else inputs.patch_tiles
        images = with_digest(
            get_image_metadata(inputs.tiles), inputs.contours, "outlines"
        )
        images = images.join(
            get_image_metadata(self.source).selectExpr(
                "slide_id", "level_no AS cut_from"
            ),
            "slide_id",
        )
        if settings.patch_level:
            images = images.join(
                get_level_scales(inputs.pyramids, settings.patch_level),
                "slide_id",
                "left",
            )
        else:
            images = images.selectExpr("*", "1L AS scale_x", "1L AS scale_y")
        # Without pyramid metadata, assume each level downsamples the previous one by 2.
        scales = {
            name: settings.custom_downsample
            * F.coalesce(name, F.lit(1 << settings.patch_level))
            for name in ("scale_x", "scale_y")
        }
        footprint = F.col("scale_x") * settings.patch_size
        self.images = materialise(
            images.withColumns(scales).withColumn("footprint", footprint)
        )
        self.faults = create_local_df(self.spark, [], FAULT_SCHEMA)
        self._copies, self._is_first_run = exit_stack, self.store("features").is_empty()
        self.source = self.for_several_stages(self.source)

    def for_several_stages(self, df: DataFrame) -> DataFrame:
        """On a first run, stage `df` once to avoid recomputing it per stage. A rerun stages only pending slides."""
        return (
            self._copies.enter_context(staged_once(self.images, df))
            if self._is_first_run
            else df
        )

    def store(self, name: str, *tables: str) -> SlideStore:
        """Return the store for the named stage."""
        return SlideStore(self.spark, f"{self.output}/{name}", tables or ["rows"])

    def set_aside(self, store: SlideStore, *tables: DataFrame) -> Sequence[DataFrame]:
        """Exclude slides whose scan failed at a stage from all later stages and from the returned `tables`."""
        if self.inputs.manifest is None:
            return tables
        failed = materialise(store.faults().join(self.images, "slide_id", "left_semi"))
        self.images, self.faults = self.images.join(
            failed, "slide_id", "left_anti"
        ), self.faults.union(failed)
        return [join_lookup(df, failed, "left_anti") for df in tables]

    def readable(self, store: SlideStore, df: DataFrame, stage: str) -> DataFrame:
        """Drop slides whose scan failed from a stage output derived from `pictures`."""
        return df if self.inputs.manifest is None else store.without_faults(df, stage)

    def after(self, stage: str) -> DataFrame:
        """Return the image metadata joined with the lineage of the upstream `stage`."""
        return self.images.join(self.store(stage).lineage(), "slide_id")

    def with_footprint(self, tiles: DataFrame) -> DataFrame:
        """Add `footprint`, the slide's patch side length at full resolution, to each tile."""
        return join_lookup(tiles, self.images.select("slide_id", "footprint"))

    def pictures(self, patches: DataFrame, tiles: DataFrame) -> DataFrame:
        """Extract patch images from the slides' `source` tiles, or from their scans if there is a manifest."""
        if self.inputs.manifest is None:
            return cut_pictures(
                patches, self.with_footprint(tiles), patch_size="footprint"
            )
        size = self.settings.patch_size * self.settings.custom_downsample
        level = self.settings.patch_level
        scans = get_scan_paths(self.inputs.manifest).selectExpr(
            "*", f"{size} AS patch_size", f"{level} AS patch_level"
        )
        return read_patch_images(patches, scans, self.inputs.opener)

    def features(
        self, contours: DataFrame, tiles: DataFrame, overlap: float = 0.0
    ) -> DataFrame:
        """Compute double-precision features for a patch grid over the contours of slides that have an image."""
        scaled_contours = join_lookup(
            contours, self.images.select("slide_id", "scale_x", "scale_y")
        )
        patches = contours_to_patches(
            scaled_contours, self.settings.grid(overlap)
        ).drop("scale_x", "scale_y")
        return encode_pictures(
            self.pictures(patches, tiles), self.inputs.encoder, "double"
        )

    def attention(self) -> AttentionResult:
        """See `store_slide_attention`."""
        inputs = self.inputs
        settings = self.settings
        network = self.inputs.network
        feature_store = self.store("features")
        dense_store = self.store("dense_attention")

        def encode(contours: DataFrame, tiles: DataFrame) -> DataFrame:
            return self.readable(
                feature_store, self.features(contours, tiles), "features"
            )

        def score_coarse(features: DataFrame) -> list[DataFrame]:
            scored = materialise(
                score_patches(features, network, ("attention", "logits"))
            )
            predictions = materialise(
                predict_from_scores(scored, network, "contour_no, x, y")
            )
            return [
                predictions,
                select_predicted_attention(scored.drop("logits"), predictions),
            ]

        def score_dense(
            contours: DataFrame,
            tiles: DataFrame,
            predictions: DataFrame,
            coarse: DataFrame,
        ) -> DataFrame:
            outlines = (
                contours
                if inputs.rois is None
                else join_lookup(contours, inputs.rois, "left")
            )
            scored = score_patches(
                self.features(outlines, tiles, settings.overlap), network
            )
            scores = dense_store.without_faults(
                select_predicted_attention(scored, predictions), "dense_attention"
            )
            if settings.rank_among_coarse:
                return with_reference_percentiles(
                    scores, coarse, SCORE_TOLERANCE
                ).select(*scores.columns, "percentile")
            return with_percentiles(scores).select(*scores.columns, "percentile")

        tissue_inputs = self.for_several_stages(inputs.contours), self.source
        feature_settings = (
            inputs.encoder,
            settings.grid(0.0),
            settings.patch_level,
            inputs.manifest is None,
        )
        coarse_features = feature_store.update(
            self.images, encode, *tissue_inputs, settings=feature_settings
        )
        self.set_aside(feature_store)
        coarse_store = self.store("coarse_attention", "predictions", "rows")
        coarse_tables = coarse_store.update_tables(
            self.images,
            score_coarse,
            coarse_features,
            settings=(feature_settings, network),
        )
        if not settings.dense:
            return AttentionResult(*coarse_tables, None, self.faults)
        dense_settings = (
            feature_settings,
            network,
            settings.grid(settings.overlap),
            settings.rank_among_coarse,
        )
        images_with_rois = _left_join_optional(self.images, inputs.rois)
        dense = dense_store.update(
            images_with_rois,
            score_dense,
            *tissue_inputs,
            *coarse_tables,
            settings=dense_settings,
        )
        return AttentionResult(
            *self.set_aside(dense_store, *coarse_tables), dense, self.faults
        )

    def sample(
        self, ranked_patches: DataFrame, results: DataFrame, spec: PatchSampleSpec
    ) -> None:
        """Sample the coarse patches according to `spec` and store their images."""
        rois = self.inputs.rois

        def extract_sample(patches: DataFrame, tiles: DataFrame) -> DataFrame:
            patch_key = "contour_no, x, y"
            if rois is not None:
                patches = clip_to_roi(patches, rois)
            if spec.mode == "range":
                sampled = sample_percentile_range(
                    patches, spec.low, spec.high, spec.k, spec.seed, patch_key
                )
            else:
                sampled = select_topk_patches(patches, spec.k, [spec.mode], patch_key)
            patch_images = self.pictures(
                sampled.select(
                    "slide_id", "pick_no", "contour_no", "x", "y", "percentile"
                ),
                tiles,
            )
            return self.readable(store, patch_images, "samples")

        group_cols = [] if self.inputs.labels is None else ["label", "pred_0"]
        metadata = reduce(
            _left_join_optional,
            [
                self.after("coarse_attention"),
                rois,
                results.select("slide_id", *group_cols),
            ],
        )
        store = SlideStore(
            self.spark, f"{self.output}/samples/{spec.name}", grouped_by=group_cols
        )
        store.update(
            metadata, extract_sample, ranked_patches, self.source, settings=spec
        )


def store_slide_attention(
    inputs: HeatmapInputs, settings: HeatmapSettings, output: str
) -> AttentionResult:
    """Classify each slide from its non-overlapping patches, then score the dense grid.

    Dense features are large and used only once, so they are scored on the fly and never stored.
    """
    with ExitStack() as exit_stack:
        return _HeatmapJob(inputs, settings, output, exit_stack).attention()


def create_heatmaps(
    inputs: HeatmapInputs, settings: HeatmapSettings, output: str
) -> tuple[AttentionResult, DataFrame]:
    """Store attention, sampled patches, heatmap images and ranked predictions for every slide with tiles.

    Returns the attention and the full-size tiles of the finest heatmap. A slide with an unreadable scan does not
    block other slides, and the next run retries it from the stage that failed.
    """
    classes = settings.class_names()
    if len(classes) != inputs.network.form.n_classes:
        raise ValueError(
            f"the network has {inputs.network.form.n_classes} classes, not the {len(classes)} named"
        )
    with ExitStack() as exit_stack:
        return _run_all_stages(
            _HeatmapJob(inputs, settings, output, exit_stack), classes
        )


def _run_all_stages(
    job: _HeatmapJob, classes: Sequence[str]
) -> tuple[AttentionResult, DataFrame]:
    inputs = job.inputs
    settings = job.settings
    output = job.output
    style = replace(settings.style, patch_size="footprint", overlap=settings.overlap)
    attention = job.attention()
    vis_tiles = job.source if inputs.patch_tiles is None else inputs.tiles
    canvas = job.for_several_stages(
        build_heatmap_canvas(job.with_footprint(vis_tiles), inputs.contours, style)
    )
    coarse = with_percentiles(attention.coarse)
    results = _left_join_optional(
        with_ranked_classes(attention.predictions, classes), inputs.labels
    )

    def render(
        grid_name: str, ranked_patches: DataFrame, rois: DataFrame | None
    ) -> DataFrame:
        images = _left_join_optional(job.after(f"{grid_name}_attention"), inputs.labels)
        return store_heatmaps(
            canvas,
            ranked_patches,
            materialise(images),
            style,
            f"{output}/{grid_name}_images",
            rois,
        ).whole

    def store_originals() -> None:
        store = SlideStore(
            job.spark,
            f"{output}/originals",
            grouped_by=[] if inputs.labels is None else ["label"],
        )
        images = _left_join_optional(job.images.select(*IMAGE_COLUMNS), inputs.labels)
        store.update(
            images,
            lambda tiles: blocks_to_tiles(
                build_image_blocks(job.with_footprint(tiles))
            ),
            vis_tiles,
        )

    actions = (
        [partial(render, "dense", attention.dense, inputs.rois)]
        if settings.dense
        else []
    )
    actions += [
        partial(render, "coarse", coarse, None),
        *([store_originals] if settings.save_original else []),
    ]
    actions += [partial(job.sample, coarse, results, spec) for spec in settings.samples]
    finest_heatmap, *_ = run_concurrently(job.spark, *actions)
    for spec in settings.samples:
        job.set_aside(job.store(f"samples/{spec.name}"))
    with VersionedFolder(job.spark, f"{output}/results").new_version() as folder:
        write_csv(results, f"{folder}/predictions")
        if inputs.manifest is not None:
            write_csv(job.faults, f"{folder}/failed")
        write_run_settings(job.spark, flatten(settings), f"{folder}/settings")
    return attention._replace(faults=job.faults), finest_heatmap
