"""Defaults for the segmentation and patching settings that a work list entry does not specify."""

from __future__ import annotations

from dataclasses import dataclass

# Settings that may appear in a work list file but are not in the `process_list` table schema.
DISPLAY_SETTINGS = ("vis_level", "line_thickness", "white_thresh", "black_thresh")
DISPLAY_SCHEMA = ", ".join(f"{name} int" for name in DISPLAY_SETTINGS)
PRESET_SCHEMA = f"""seg_level int, sthresh int, mthresh int, close_size int, use_otsu boolean, a_t double, a_h double,
    max_n_holes int, use_padding boolean, contour_fn string, keep_ids string, exclude_ids string, {DISPLAY_SCHEMA}"""
# JSON column holding the values from a work list file that could not be cast to their column's type.
UNREADABLE_CELLS_COLUMN = "unreadable_cells"
# Settings that affect a slide's segmented regions.
SEGMENTATION_SETTINGS = "seg_level sthresh mthresh close_size use_otsu a_t a_h max_n_holes keep_ids exclude_ids".split()


@dataclass(frozen=True)
class Preset:
    """Values for all work list setting columns. The defaults suit small specimens.

    Attributes:
        seg_level: pyramid level to segment; a negative value selects the level closest to 64x downsampling.
        sthresh: smoothed saturation threshold above which a pixel is classified as tissue.
        mthresh: kernel size of the median filter that smooths the saturation.
        close_size: kernel size of the morphological closing that fills small gaps; disabled if not positive.
        use_otsu: compute a per-slide Otsu threshold instead of using `sthresh`.
        a_t: area that a region must exceed, in units of 512x512 full-resolution pixels.
        a_h: area that a hole must exceed to be kept, in the same unit.
        max_n_holes: maximum number of holes to keep per region, largest first.
        use_padding: allow patches that extend beyond the slide bounds.
        contour_fn: name of the test that decides whether a patch is inside tissue.
        keep_ids: comma-separated region numbers to include, or "none" to include all.
        exclude_ids: region numbers to exclude, or "none".
        vis_level: pyramid level for previews; a negative value selects it as for `seg_level`.
        line_thickness: width of the outlines in previews, in full-resolution pixels.
        white_thresh: a patch is blank if its mean saturation is below this threshold.
        black_thresh: a patch is black if all three channel means are below this threshold.
    """

    seg_level: int = -1
    sthresh: int = 8
    mthresh: int = 7
    close_size: int = 4
    use_otsu: bool = False
    a_t: float = 1.0
    a_h: float = 1.0
    max_n_holes: int = 2
    use_padding: bool = True
    contour_fn: str = "four_pt"
    keep_ids: str = "none"
    exclude_ids: str = "none"
    vis_level: int = -1
    line_thickness: int = 50
    white_thresh: int = 5
    black_thresh: int = 50

    def for_segmenting(self) -> list:
        """Return this preset's values for `SEGMENTATION_SETTINGS`."""
        return [getattr(self, name) for name in SEGMENTATION_SETTINGS]


DEFAULT_PRESET = Preset()

# Standard presets by specimen type.
PRESETS = {
    "small_specimen": DEFAULT_PRESET,
    "large_specimen": Preset(a_t=100.0, a_h=16.0, max_n_holes=8),
    "biopsy": Preset(sthresh=15, mthresh=11, close_size=2),
    "resection": Preset(
        sthresh=15, mthresh=11, a_t=100.0, a_h=16.0, max_n_holes=8, line_thickness=150
    ),
    "public_cohort": Preset(a_t=16.0, a_h=4.0, max_n_holes=8, line_thickness=100),
    "squamous_cell": Preset(
        sthresh=4, close_size=6, a_t=16.0, a_h=3.0, max_n_holes=10, line_thickness=65
    ),
}
