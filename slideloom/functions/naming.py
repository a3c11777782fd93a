"""Helpers for slide ids, case ids and file names. Matching is literal, with no trimming or normalisation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SLIDE_EXTENSION = ".svs"
# Spark escapes directory names again on write, and the result must fit the typical 255-byte file name limit.
_MAX_FOLDER_NAME_LENGTH = 80


def ensure_trailing_slash(path: str) -> str:
    """Return the path with exactly one trailing slash, so prefix checks do not match sibling directories."""
    return path.rstrip("/") + "/"


def sanitize_folder_name(value: str | Column) -> Column:
    """URL-encode a string as a unique directory name. Long names are truncated and suffixed with a hash of the full value."""
    encoded = F.url_encode(value)
    truncated = F.concat_ws(
        "~",
        F.left(encoded, F.lit(_MAX_FOLDER_NAME_LENGTH)),
        F.left(F.sha2(value, 256), F.lit(16)),
    )
    return F.when(F.length(encoded) > _MAX_FOLDER_NAME_LENGTH, truncated).otherwise(
        encoded
    )


def file_name(path: str) -> Column:
    """Return the part of the path after the last slash."""
    return F.expr(f"substring_index({path}, '/', -1)")


def parent_path(path: str) -> Column:
    """Return the path up to and including the last slash."""
    return F.expr(
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)))"
    )


def parent_folder_name(path: str) -> Column:
    """Return the name of the file's parent directory."""
    return F.expr(f"split_part({path}, '/', -2)")


def has_extension(path: str, extension: str) -> Column:
    """Check whether the path ends with the extension, ignoring ASCII case."""
    return F.rlike(F.expr(path), F.lit(rf"(?i){re.escape(extension)}\z"))


def file_stem(path: str, extension: str) -> Column:
    """Return the file name without its extension. Assumes the path ends with `extension`."""
    return F.expr(
        f"substring_index(left({path}, length({path}) - {len(extension)}), '/', -1)"
    )


def strip_suffix(name: str, suffix: str) -> Column:
    """Remove one trailing occurrence of the suffix, if present."""
    return F.regexp_replace(F.expr(name), rf"{re.escape(suffix)}\z", "")


def parse_id_list(text: str) -> Column:
    """Parse region ids such as "3, 1,3" or "none" into a sorted, deduplicated array. Return null for invalid input."""
    return F.expr(
        rf"""CASE WHEN {text} = 'none' THEN cast(array() AS array<int>)
                  WHEN forall(split({text}, ','), item -> item RLIKE r'\A *[0-9]{{1,9}} *\z')
                  THEN sort_array(array_distinct(cast(split({text}, ',') AS array<int>))) END"""
    )
