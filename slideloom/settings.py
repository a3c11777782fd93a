"""Load job settings from files and the command line. Settings are frozen dataclasses and may be nested."""

from __future__ import annotations

import hashlib
import json
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import fields, is_dataclass, replace
from pathlib import Path
from typing import Any

import numpy as np


def read_settings_file(path: str) -> dict[str, Any]:
    """Parse a JSON, TOML or YAML settings file. YAML requires PyYAML."""
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith((".yaml", ".yml")):
        import yaml

        return yaml.safe_load(text) or {}
    return tomllib.loads(text) if path.endswith(".toml") else json.loads(text)


def parse_value(text: str) -> Any:
    """Parse a command-line value as JSON, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def apply_overrides[T](settings: T, overrides: Mapping[str, Any]) -> T:
    """Return a copy of `settings` with overrides applied. Nested fields take a mapping or dotted key ("style.alpha")."""
    for dotted_name, value in overrides.items():
        name, _, nested_name = dotted_name.partition(".")
        if name not in {field.name for field in fields(settings)}:
            raise ValueError(f"{type(settings).__name__} has no setting {name!r}")
        current = getattr(settings, name)
        if nested_name or isinstance(value, Mapping):
            value = apply_overrides(
                current, {nested_name: value} if nested_name else value
            )
        elif isinstance(value, list):
            value = tuple(
                type(current[0])(**item) if isinstance(item, Mapping) else item
                for item in value
            )
        settings = replace(settings, **{name: value})
    return settings


def load_settings[T](
    defaults: T, path: str | None = None, overrides: Iterable[str] = ()
) -> T:
    """Apply an optional settings file to `defaults`, followed by "name=value" overrides."""
    settings = apply_overrides(defaults, read_settings_file(path)) if path else defaults
    pairs = (override.partition("=") for override in overrides)
    return apply_overrides(
        settings, {name: parse_value(text) for name, _, text in pairs}
    )


def flatten(settings: Any, prefix: str = "") -> dict[str, Any]:
    """Flatten nested settings into a dict keyed by dotted name, for logging with a run."""
    flattened = {}
    for field in (field for field in fields(settings) if field.compare):
        value = getattr(settings, field.name)
        flattened |= (
            flatten(value, f"{prefix}{field.name}.")
            if is_dataclass(value)
            else {prefix + field.name: value}
        )
    return flattened


def digest(value: Any) -> str:
    """Return a hash of settings or weights that is stable across processes, ignoring fields with `compare=False`."""
    if is_dataclass(value):
        value = {
            field.name: getattr(value, field.name)
            for field in fields(value)
            if field.compare
        }
    if isinstance(value, Mapping):
        value = [(name, value[name]) for name in sorted(value)]
    if isinstance(value, list | tuple):
        value = [digest(item) for item in value]
    return hashlib.sha256(
        value.tobytes() if isinstance(value, np.ndarray) else repr(value).encode()
    ).hexdigest()
