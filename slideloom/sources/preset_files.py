"""Read and write presets as single-row CSV files."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import SparkSession

from slideloom.presets import PRESET_SCHEMA, PRESETS, Preset
from slideloom.runtime import create_local_df
from slideloom.sources.csv_files import conform_to_schema, read_settings_csv, write_csv


def write_preset(spark: SparkSession, preset: Preset, path: str) -> None:
    """Save a preset for later runs."""
    write_csv(create_local_df(spark, [astuple(preset)], PRESET_SCHEMA), path)


def read_preset(spark: SparkSession, name_or_path: str) -> Preset:
    """Load a built-in preset by name, or read a preset file. Settings omitted from the file keep their defaults."""
    if name_or_path in PRESETS:
        return PRESETS[name_or_path]
    rows = conform_to_schema(
        read_settings_csv(spark, name_or_path), PRESET_SCHEMA
    ).take(2)
    if len(rows) != 1:
        raise ValueError(f"{name_or_path} must hold exactly one row of settings")
    return Preset(
        **{
            name: value
            for name, value in rows[0].asDict().items()
            if value not in (None, "")
        }
    )
