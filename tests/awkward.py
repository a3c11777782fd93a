"""Small edge-case test tables. All names, labels and pixels are synthetic, and many are deliberately corrupt."""

from __future__ import annotations

import itertools
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NOW = datetime(2025, 1, 1, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")
EDGE_CASE_IDS = ["007", "7", 'a, "b".c', "größe 5", "x.svs.y", " padded ", "L" * 200]
SLIDE_IDS = [*EDGE_CASE_IDS, *(f"s{n}" for n in range(40))]

_INT = pa.int32()
_LONG = pa.int64()
_TEXT = pa.string()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_FLOATS = pa.list_(pa.float32())
_RING_TYPE = pa.list_(pa.struct([("x", _INT), ("y", _INT)]))
_COLUMN_TYPES = {
    **dict.fromkeys(
        [
            "size_bytes",
            "line_no",
            "entry_id",
            "contour_no",
            "patch_id",
            "row_no",
            "output_id",
        ],
        _LONG,
    ),
    **dict.fromkeys(["modified_at", "saved_at", "logged_at"], _TIME),
    **dict.fromkeys(
        ["a_t", "a_h", "seg_secs", "patch_secs", "stitch_secs", "inst_loss"], _DOUBLE
    ),
    **dict.fromkeys(["features", "weights", "logits", "probs"], _FLOATS),
    **dict.fromkeys(["use_otsu", "use_padding"], pa.bool_()),
    "levels": pa.list_(pa.struct([("w", _INT), ("h", _INT)])),
    "rgb": pa.binary(),
    "ring": _RING_TYPE,
    "holes": pa.list_(_RING_TYPE),
    "score": pa.float32(),
    "shape": pa.list_(_INT),
}


def to_arrow_table(rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the dataset's column types. Missing fields become null."""
    columns = {
        name: [row.get(name) for row in rows]
        for name in dict.fromkeys(itertools.chain(*rows))
    }

    def infer_type(name):
        return _COLUMN_TYPES.get(
            name,
            _TEXT if any(isinstance(value, str) for value in columns[name]) else _INT,
        )

    return pa.table(
        {name: pa.array(values, infer_type(name)) for name, values in columns.items()}
    )


def make_stained_image(mask: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Generate an image with pink tissue where the mask is set and a near-white background elsewhere."""
    tissue = rng.integers((150, 40, 120), (250, 150, 220), (*mask.shape, 3))
    return np.where(
        mask[..., None], tissue, rng.integers(238, 243, (*mask.shape, 3))
    ).astype(np.uint8)


def make_tile_rows(slide_id: str, pixels: np.ndarray, downsample: int) -> list[dict]:
    h, w, _ = pixels.shape
    metadata = {
        "slide_id": slide_id,
        "level_no": 1,
        "downsample": downsample,
        "level_w": w,
        "level_h": h,
    }
    tiles = {
        (x, y): pixels[y : y + 64, x : x + 64]
        for y in range(0, h, 64)
        for x in range(0, w, 64)
    }
    return [
        metadata
        | {
            "tile_x": x,
            "tile_y": y,
            "w": tile.shape[1],
            "h": tile.shape[0],
            "rgb": tile.tobytes(),
        }
        for (x, y), tile in tiles.items()
    ]


def _random_choice(rng: np.random.Generator, *choices):
    return choices[rng.integers(len(choices))]


def _images(rng: np.random.Generator) -> dict[str, tuple[np.ndarray, int]]:
    def make_block_mask(h, w, block_size, density):
        return np.kron(
            rng.random((h // block_size + 1, w // block_size + 1)) < density,
            np.ones((block_size, block_size), bool),
        )[:h, :w]

    y, x = np.mgrid[:150, :620]
    nested_rings = (np.hypot(x - 512, y - 75) // 11 % 2 == 1) & (
        np.hypot(x - 512, y - 75) < 66
    )
    masks = [
        (nested_rings | (make_block_mask(150, 620, 9, 0.6) & (x < 430)), 32),
        (make_block_mask(540, 70, 8, 0.7), 64),
        (make_block_mask(130, 140, 10, 0.65), 16),
        (np.ones((1, 1), bool), 32),
        (np.ones((3, 70), bool), 64),
        (np.zeros((20, 20), bool), 32),
        (np.ones((65, 64), bool), 64),
        *((make_block_mask(90, 75, 7, 0.6), 64) for _ in range(8)),
    ]
    return {
        slide: (make_stained_image(mask, rng), downsample)
        for slide, (mask, downsample) in zip(SLIDE_IDS, masks, strict=False)
    }


def _make_tiles(images: dict) -> list[dict]:
    tiles = [
        tile
        for slide, image in images.items()
        for tile in make_tile_rows(slide, *image)
    ]
    tiles[1]["rgb"], tiles[12]["rgb"] = None, b"short"
    del tiles[33]
    corrupt_slide_tile = make_tile_rows(
        "damaged", np.zeros((10, 600, 3), np.uint8), 32
    )[0] | {"rgb": None}
    return [*tiles, corrupt_slide_tile, *tiles[::5], *[tiles[0]] * 30]


def _make_slides(rng: np.random.Generator, images: dict) -> list[dict]:
    pyramids = [
        None,
        [(90, 70)],
        [(2_000_000_000, 1_900_000_000), (40_000_000, 39_000_000)],
        [(999, 801), (333, 200)],
    ]
    rows = []
    for slide in SLIDE_IDS:
        levels = _random_choice(
            rng,
            *pyramids,
            [(70_000, 50_000), (17_500, 12_500), (2187, 1562), (1093, 781)],
        )
        if slide in images:
            (h, w, _), downsample = images[slide][0].shape, images[slide][1]
            levels = [(w * downsample, h * downsample), (w, h)]
        labels = {
            "case_id": _random_choice(
                rng, None, "", "01", "1", *(f"pt-{n}" for n in range(30))
            ),
            "source": _random_choice(
                rng, "north", "harbor", "valley", "ridge", "Süd/West", "", None
            ),
            "label": _random_choice(
                rng,
                *["normal_tissue", "tumor_tissue"] * 6,
                "indeterminate",
                "Tumor_tissue",
                None,
            ),
            "subtype": _random_choice(
                rng,
                *["subtype_1", "subtype_2", "subtype_3"] * 4,
                "mixed",
                "subtype_1 ",
                None,
            ),
        }
        rows.append({"slide_id": slide, **labels, "levels": levels})
    return rows + rows[::4]


def _make_slide_files(rng: np.random.Generator) -> list[dict]:
    folders = [
        "scans",
        "scans/inbox",
        "scans/ridge",
        "scans/ridge/01",
        "scans/north/pt-1",
        "scans/1",
        "scans_old",
    ]
    extensions = [".svs", ".svs", ".svs", ".SVS", ".svs.md5", ".tiff", ".ſvs", ".svs\n"]
    paths = [
        f"/archive/{_random_choice(rng, *folders)}/{slide}{_random_choice(rng, *extensions)}"
        for slide in [*SLIDE_IDS, ""] * 3
    ]
    return [
        {"full_path": path, "size_bytes": n % 3 or None, "modified_at": NOW}
        for n, path in enumerate(paths * 2)
    ]


def _make_work_list_entries(rng: np.random.Generator) -> list[dict]:
    valid_values = {
        "process": [1, 1, None],
        "status": [None, "tbp", "processed"],
        "seg_level": [None, -1, -7, 1],
        "sthresh": [None, 0, 20, 100],
        "mthresh": [None, 1, 3, 17],
        "close_size": [None, -1, 0, 1, 3, 6],
        "use_otsu": [None, True, False],
        "a_t": [None, 0.0, 0.25],
        "a_h": [None, 0.0, 0.3],
        "max_n_holes": [None, 0, 1, 50],
        "a": [None, 5, -3_000_000, 2_000_000_000],
        "keep_ids": [None, "", "none", " 2 , 0,0, 999999999"],
        "exclude_ids": [None, "none", "1"],
        "use_padding": [None, True, False],
        "contour_fn": [None, "", "basic", "center", "four_pt_hard"],
        "label": [None, "0", "2", "3", "subtype_2", ""],
        "x1": [0, -100, 300, 9000],
        "y1": [None, 0, 10, 128, -33],
        "x2": [1000, 2048, 2_000_000_000],
        "y2": [700, 5000],
        **{column: [None, -1.0, 0.0, 2.5] for column in ("seg_secs", "patch_secs")},
        "stitch_secs": [None, -1.0],
    }
    invalid_values = [
        ("seg_level", 9),
        ("sthresh", 256),
        ("mthresh", 4),
        ("mthresh", -3),
        ("a_t", -1.0),
        ("process", 0),
    ]
    invalid_values += [
        ("keep_ids", text) for text in ("1,", "1234567890", "None", "1\n", "٣")
    ] + [("contour_fn", "Center")]
    rows = []
    for entry_id, slide in enumerate([*SLIDE_IDS, "unknown", "x.svs.svs", *SLIDE_IDS]):
        row = {
            "entry_id": entry_id,
            "slide_name": slide + _random_choice(rng, "", ".svs"),
            "saved_at": NOW,
        }
        rows.append(
            row
            | {
                column: _random_choice(rng, *values)
                for column, values in valid_values.items()
            }
        )
    for row, (column, value) in zip(reversed(rows), invalid_values, strict=False):
        row[column] = value
    rows[len(SLIDE_IDS) + 2 + 14]["close_size"] = 2**31 - 1
    return [*rows, *rows[::6], rows[0] | {"entry_id": -1, "slide_name": None, "a": 9}]


def _make_contours(rng: np.random.Generator, images: dict) -> list[dict]:
    def make_ring(centre, max_offset, n_vertices):
        """Generate a random ring, usually snapped to a grid so test points often fall exactly on edges and vertices."""
        grid_step = _random_choice(rng, 1, 16, 64, 64)
        points = (
            (centre + rng.integers(-max_offset, max_offset, (n_vertices, 2))).clip(0)
            // grid_step
            * grid_step
        )
        return [tuple(point) for point in points.tolist()]

    def make_square(x, y, side):
        return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]

    rows = []
    for slide in [*SLIDE_IDS[:20], "damaged", "unknown"]:
        size = (
            np.array(images[slide][0].shape[1::-1]) * images[slide][1]
            if slide in images
            else np.array([3000, 3000])
        )
        for contour_no in rng.choice(200, 5, replace=False).tolist() + [0, 2]:
            centre = rng.integers(0, size)
            holes = [
                make_ring(centre, 500, rng.integers(1, 7))
                for _ in range(rng.integers(4))
            ]
            exterior = make_ring(centre, 1500, _random_choice(rng, 1, 2, 3, 5, 9))
            rows.append(
                {
                    "slide_id": slide,
                    "contour_no": contour_no,
                    "ring": exterior,
                    "holes": holes or None,
                }
            )
    nested = [
        (make_square(0, 0, 19_000), [make_square(15_360, 512, 2048)] * 3),
        (make_square(16_000, 1000, 768), []),
    ]
    rows += [
        {"slide_id": SLIDE_IDS[0], "contour_no": -n - 1, "ring": r, "holes": h}
        for n, (r, h) in enumerate(nested)
    ]
    rows.append(
        {
            "slide_id": "far",
            "contour_no": 2**40,
            "ring": make_square(2**31 - 1001, 2**31 - 1001, 1000),
        }
    )
    return list({(row["slide_id"], row["contour_no"]): row for row in rows}.values())


def _make_annotations() -> list[dict]:
    def to_xml(*points, inner=""):
        return (
            "<Annotation>"
            + "".join(f'<Coordinate X="{x}" Y="{y}"/>' for x, y in points)
            + inner
            + "</Annotation>"
        )

    box = to_xml((128, 128), (896.9, 128), ("8.96e2", "+640"), (128, 640))
    triangle = to_xml((-0.9, -500), (2000, 0), (0, 2000))
    max_extent_triangle = to_xml(
        (-(2**31), -(2**31)), (2**31 - 1, 2**31 - 1), (-(2**31), 2**31 - 1)
    )
    polygon = (
        '{"type": "Polygon", "coordinates": [[[0, 0], [1500.7, 0], [0, 1e3]], []]}'
    )
    bodies = {
        "xml": [
            f"<a xmlns='urn:x'>{box}<!-- {triangle} --><b>{triangle}{box}</b><Annotation/><Coordinate X='no'/></a>",
            to_xml((0, 0), inner=triangle),
            max_extent_triangle,
            f"<annotation>{to_xml((384, 384))}</annotation>",
            f"<a>{box}",
            f"<a>{box}{to_xml(('1,5', 2))}</a>",
            *(to_xml((invalid, 2)) for invalid in ("nan", "1_0", 2**31, "1e999", "")),
            "<Annotation><Coordinate X='1'/></Annotation>",
            "",
            None,
        ],
        "txt": [
            f"[{polygon}, {polygon}]",
            "[{'type': 'it\\'s \"free\"', 'coordinates': [[[[0, 0], [900, 0]], [], [[900, 900]]], [[]]]}]",
            "[]",
            polygon,
            f"[{polygon}] trailing",
            f"[{polygon}, null]",
            *(
                f"[{polygon.replace('1e3', invalid)}]"
                for invalid in ("NaN", '"5"', "true", "1, 2", "3e9")
            ),
            "[{'type': 'Freehand', 'coordinates': [[[1, 2]]]}]",
            "[{'coordinates': []}]",
            "sum([1, 2])",
            None,
        ],
    }
    return [
        {
            "file_path": f"/marks/{n}.{extension}",
            "slide_id": SLIDE_IDS[n % 9],
            "body": body,
        }
        for extension, texts in bodies.items()
        for n, body in enumerate(texts)
    ]


def _make_features(rng: np.random.Generator) -> list[dict]:
    ids, rows = itertools.count(-300), []
    for n, slide in enumerate([*SLIDE_IDS[:-4], "unknown"]):
        vectors = rng.normal(
            n % 3 / 4, 1, (700 if n == 0 else _random_choice(rng, 1, 3, 12, 30), 32)
        ).tolist()
        vectors += [vectors[0]] * _random_choice(rng, 0, 9) + _random_choice(
            rng, [], [None, [], [1.0] * 16, [NAN] * 32]
        )
        for index, vector in enumerate(
            [[INF, *[0.0] * 31], [0.0] * 31 + [-INF]] if n == 20 else vectors
        ):
            corner = {"x": index % 70 * 256, "y": index // 70 * 256}
            rows.append(
                {
                    "patch_id": next(ids) * _random_choice(rng, 1, 1_000_003),
                    "slide_id": slide,
                    **corner,
                }
            )
            rows[-1]["features"] = vector
    return [*rows, *rows[::3], *[rows[5]] * 200]


def _make_scores(rng: np.random.Generator, features: list[dict]) -> list[dict]:
    def sample_score(slide):
        overrides = {
            SLIDE_IDS[1]: 800 + rng.random(),
            SLIDE_IDS[2]: 0.25,
            SLIDE_IDS[7]: _random_choice(rng, 3e38, -3e38, 1e-44),
        }
        return _random_choice(
            rng,
            None,
            NAN,
            INF,
            0.0,
            -0.0,
            *[overrides.get(slide, round(rng.normal(), 1))] * 25,
        )

    patches_by_id = {
        row["patch_id"]: row for row in features if row["slide_id"] in SLIDE_IDS[:12]
    }
    shared_columns = ("patch_id", "slide_id", "x", "y")
    rows = [
        {name: row[name] for name in shared_columns} | {"grid": "coarse"}
        for row in patches_by_id.values()
    ]
    for n, slide in enumerate(
        [*SLIDE_IDS[:9], *SLIDE_IDS[13:20]] * 60 + [SLIDE_IDS[0]] * 600
    ):
        x, y = rng.integers(
            0, (160 if slide == SLIDE_IDS[0] else 14, 14)
        ) * 128 + _random_choice(rng, 0, 0, 5)
        rows.append(
            {
                "patch_id": 10**12 + n,
                "slide_id": slide,
                "x": int(x),
                "y": int(y),
                "grid": "dense",
            }
        )
    return [row | {"score": sample_score(row["slide_id"])} for row in rows]


def _make_split_files(rng: np.random.Generator) -> list[dict]:
    row_keys = itertools.product(("tumor", "subtype"), range(9), range(30))
    return [
        {"task": task, "fold": fold, "row_no": row_no}
        | {"train": _random_choice(rng, *SLIDE_IDS, "unknown") if fold < 7 else None}
        | {
            split: (
                _random_choice(rng, *SLIDE_IDS, "07")
                if row_no < 7 and fold != 8
                else None
            )
            for split in ("val", "test")
        }
        for task, fold, row_no in row_keys
    ]


def _make_checkpoints(rng: np.random.Generator) -> list[dict]:
    def get_attention_shapes(n_classes, n_branches, *gate_layers):
        gate_shapes = dict.fromkeys(gate_layers, (8, 16)) | {
            "att_c.module": (n_branches, 8)
        }
        return (
            {"fc": (16, 32), "cls": (n_classes, 16)}
            | gate_shapes
            | {f"inst{c}": (2, 16) for c in range(n_classes)}
        )

    models = {
        "tumor_gated": get_attention_shapes(2, 1, "att_a.module", "att_b"),
        "tumor_plain": get_attention_shapes(2, 1, "att_a"),
        "subtype_multi": get_attention_shapes(3, 3, "att_a", "att_b")
        | {"instance_loss_fn": (2, 2)},
        "tumor_max": {"fc": (16, 32), "cls": (2, 16)},
        "subtype_max": {"fc": (16, 32), "cls": (3, 16)},
        "encoder": {"embed": (32, 48)},
    }
    return [
        {
            "model": model,
            "fold": fold,
            "tensor": f"{layer}.{param_name}",
            "shape": list(shape),
        }
        | {
            "weights": rng.normal(
                0, 400 if (fold, layer) == (7, "att_c.module") else 0.3, np.prod(shape)
            ).tolist()
        }
        for model, layers in models.items()
        for fold in range(1 if model == "encoder" else 10)
        for layer, weight_shape in layers.items()
        for param_name, shape in (("weight", weight_shape), ("bias", weight_shape[:1]))
    ]


def _make_bag_outputs(rng: np.random.Generator) -> list[dict]:
    rows = []

    def append_output(run, fold, epoch, split, y, logits):
        exp_logits = np.exp(np.subtract(logits, max(logits)))
        outputs = {
            "logits": list(logits),
            "probs": (exp_logits / exp_logits.sum()).round(1).tolist(),
        }
        metadata = {
            "run": run,
            "fold": fold,
            "epoch": epoch,
            "split": split,
            "slide_id": _random_choice(rng, *SLIDE_IDS),
            "y": y,
        }
        outputs["inst_loss"] = _random_choice(rng, None, 0.5)
        rows.append({"output_id": len(rows), **metadata, **outputs, "logged_at": NOW})

    runs = {"two/a": 2, "three": 3}
    for (run, n_classes), fold, split in itertools.product(
        runs.items(), range(3), ("val", "test", "all")
    ):
        for _ in range(0 if (fold, split) == (2, "val") else 15):
            logits = rng.normal(size=n_classes) * _random_choice(
                rng, 0, 1, 1, 20, 5000, NAN
            )
            append_output(
                run,
                fold,
                None,
                split,
                _random_choice(rng, None, *list(range(min(n_classes, fold + 1))) * 4),
                logits,
            )
    peaked_curves = [lambda epoch: -abs(epoch - 20), lambda epoch: -abs(epoch - 45)]
    curves = [
        *peaked_curves,
        lambda epoch: 1,
        lambda epoch: NAN,
        lambda epoch: NAN if epoch > 40 else epoch,
    ]
    for (fold, curve), epoch, split in itertools.product(
        enumerate(curves), range(75), ("train", "val")
    ):
        if epoch % 11 != 10:
            append_output("trial", fold, epoch, split, 1, [0.0, curve(epoch) / 20])
    return rows + rows[::5]


def write_edge_case_tables(data_dir: Path) -> None:
    rng = np.random.default_rng(7)
    images = _images(rng)
    features = _make_features(rng)
    case_ids = ["pt-1", "01", "1", "inbox", None, "007", "pt-1", "ridge", "01"]
    tables = {
        "slide_files": _make_slide_files(rng),
        "case_labels": [
            {
                "line_no": n,
                "case_id": case_id,
                "label": None if n == 8 else f' "label", {n}',
            }
            for n, case_id in enumerate(case_ids)
        ],
        "slides": _make_slides(rng, images),
        "process_list": _make_work_list_entries(rng),
        "slide_tiles": _make_tiles(images),
        "tissue_contours": _make_contours(rng, images),
        "annotation_files": _make_annotations(),
        "patch_features": features,
        "patch_scores": _make_scores(rng, features),
        "split_files": _make_split_files(rng),
        "checkpoints": _make_checkpoints(rng),
        "bag_outputs": _make_bag_outputs(rng),
    }
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows).take(rng.permutation(len(rows))),
            data_dir / f"{name}.parquet",
        )
