"""Override frozen dataclass settings from mappings or from JSON, TOML or YAML files."""

import json
import tomllib
from collections.abc import Mapping
from dataclasses import fields, is_dataclass, replace
from pathlib import Path


def read_settings(path: str) -> dict:
    """Load a local config file into a dict. YAML files require PyYAML."""
    file = Path(path)
    text = file.read_text(encoding="utf-8")
    if file.suffix == ".toml":
        return tomllib.loads(text)
    if file.suffix in (".yaml", ".yml"):
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(
                "reading YAML needs PyYAML; use JSON or TOML instead"
            ) from error
        return yaml.safe_load(text) or {}
    return json.loads(text)


def apply_overrides(defaults, overrides: Mapping):
    """Return a copy of a dataclass with overrides applied, recursing into nested dataclasses."""
    if unknown := sorted(set(overrides) - {field.name for field in fields(defaults)}):
        raise ValueError(
            f"unknown settings for {type(defaults).__name__}: {', '.join(unknown)}"
        )
    changes = {}
    for name, value in overrides.items():
        default = getattr(defaults, name)
        is_nested = is_dataclass(default) and isinstance(value, Mapping)
        changes[name] = apply_overrides(default, value) if is_nested else value
    return replace(defaults, **changes)
