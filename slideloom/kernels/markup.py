"""Parse polygon rings from an annotation file. Any malformed content raises ValueError for the whole file."""

from __future__ import annotations

import json
import re
from typing import Any
from xml.parsers import expat

Ring = list[tuple[int, int]]

_NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
_QUOTED = re.compile(r""""(?:[^"\\]|\\.)*"|'((?:[^'\\]|\\.)*)'""", re.DOTALL)
_QUOTE_REPLACEMENTS = {"\\'": "'", '"': '\\"'}


def _parse_coordinate(value: Any) -> int:
    if type(value) not in (int, float):
        raise ValueError(f"coordinate {value!r} is not a number")
    if not -(2**31) - 1 < value < 2**31:
        raise ValueError(f"coordinate {value!r} does not fit in 32 bits")
    return int(value)


def _parse_coordinate_attribute(attributes: dict[str, str], name: str) -> int:
    text = attributes.get(name)
    return _parse_coordinate(float(text) if text and _NUMBER.fullmatch(text) else text)


def xml_rings(body: str) -> list[Ring]:
    """Parse one ring per Annotation element, in document order, from the X and Y of its Coordinate descendants."""
    rings: list[Ring] = []
    open_rings: list[Ring] = []

    def start_element(name: str, attributes: dict[str, str]) -> None:
        if name == "Annotation":
            rings.append([])
            open_rings.append(rings[-1])
        elif name == "Coordinate":
            for ring in open_rings:
                ring.append(
                    (
                        _parse_coordinate_attribute(attributes, "X"),
                        _parse_coordinate_attribute(attributes, "Y"),
                    )
                )

    def end_element(name: str) -> None:
        if name == "Annotation":
            open_rings.pop()

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = start_element, end_element
    try:
        parser.Parse(body, True)
    except expat.ExpatError as error:
        raise ValueError(f"not well-formed XML: {error}") from error
    return rings


def _to_double_quoted(string: re.Match[str]) -> str:
    if string[1] is None:
        return string[0]
    return (
        '"'
        + re.sub(
            r'\\.|"',
            lambda match: _QUOTE_REPLACEMENTS.get(match[0], match[0]),
            string[1],
        )
        + '"'
    )


def _require_list(value: Any) -> list[Any]:
    if not isinstance(value, list):
        raise ValueError(f"expected a list, found {type(value).__name__}")
    return value


def _parse_point(value: Any) -> tuple[int, int]:
    if len(_require_list(value)) != 2:
        raise ValueError("a point must have two coordinates")
    return _parse_coordinate(value[0]), _parse_coordinate(value[1])


def text_rings(body: str) -> list[Ring]:
    """Parse rings from a JSON list of {type, coordinates} objects, allowing single-quoted strings.

    A Polygon stores each ring as a list of points; any other type stores it as polylines, which are concatenated.
    """
    try:
        shapes = json.loads(_QUOTED.sub(_to_double_quoted, body))
    except (json.JSONDecodeError, RecursionError) as error:
        raise ValueError(f"malformed JSON: {error}") from error
    rings = []
    for shape in _require_list(shapes):
        if not (isinstance(shape, dict) and {"type", "coordinates"} <= shape.keys()):
            raise ValueError("expected an object with type and coordinates")
        for ring_coords in _require_list(shape["coordinates"]):
            polylines = (
                [ring_coords]
                if shape["type"] == "Polygon"
                else _require_list(ring_coords)
            )
            rings.append(
                [
                    _parse_point(point)
                    for polyline in polylines
                    for point in _require_list(polyline)
                ]
            )
    return rings
