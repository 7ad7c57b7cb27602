"""Settings for the collect and aggregate jobs, loaded from layered TOML files."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, is_dataclass
from functools import reduce
from importlib.resources import files
from pathlib import Path
from pkgutil import resolve_name
from typing import Any

from refrain.endpoint import Endpoint
from refrain.operators.user_code import TypedMapping
from refrain.sinks.catalog import table_name_for
from refrain.storage import Folder
from refrain.streaming.aggregate import AggregateOptions

_BASE_ENVIRONMENT = "base"
_ENDPOINTS = ("lines", "topic", "snapshots", "store")


@dataclass(frozen=True)
class CollectOptions:
    """Options for the collect job. ``exactly_once`` deduplicates published lines by ``line_id``."""

    exactly_once: bool = False


@dataclass(frozen=True)
class JobMappings:
    """User-defined source and sink mappings for the collect job, followed by those for the aggregate job."""

    line_source: TypedMapping | None = None
    topic_sink: TypedMapping | None = None
    topic_source: TypedMapping | None = None
    store_sink: TypedMapping | None = None


@dataclass(frozen=True)
class Settings:
    """Job sources, sinks and runtime options. See ``config/base.toml`` for field descriptions."""

    lines: Endpoint
    topic: Endpoint
    snapshots: Endpoint
    store: Endpoint
    collect: CollectOptions
    aggregate: AggregateOptions
    trigger_seconds: float
    table_name: str | None = None
    store_key: Sequence[str] = ("hash",)
    mappings: JobMappings = JobMappings()
    work_dir: str | None = None
    spark: Mapping[str, str] = field(default_factory=dict)


def load_settings(
    environment: str = "local",
    *overrides: Mapping[str, Any],
    config_dir: str | None = None,
) -> Settings:
    """Load the base settings, then deep-merge the environment's file and each of ``overrides`` in order."""
    folder = Path(config_dir) if config_dir else files("refrain") / "config"
    config_files = {
        entry.name.removesuffix(".toml"): entry
        for entry in folder.iterdir()
        if entry.name.endswith(".toml")
    }
    environments = sorted(config_files.keys() - {_BASE_ENVIRONMENT})
    if environment not in environments:
        raise ValueError(
            f"unknown environment {environment!r}; choose from {', '.join(environments)}"
        )
    layers = [
        tomllib.loads(config_files[name].read_text("utf-8"))
        for name in (_BASE_ENVIRONMENT, environment)
        if name in config_files
    ]
    config = reduce(
        _merge_config,
        [*layers, *overrides],
        {"collect": {}, "aggregate": {}, "mappings": {}},
    )
    try:
        config |= {name: Endpoint(**config.get(name, {})) for name in _ENDPOINTS}
        config |= {
            "collect": CollectOptions(**config["collect"]),
            "aggregate": AggregateOptions(**config["aggregate"]),
        }
        config["mappings"] = JobMappings(
            **{
                name: _resolve_mapping(spec)
                for name, spec in config["mappings"].items()
            }
        )
        return Settings(**config)
    except (TypeError, ImportError, AttributeError) as error:
        raise ValueError(
            f"bad settings for the environment {environment!r}: {error}"
        ) from error


def build_folder_settings(folder: Folder, **overrides: Any) -> Settings:
    """Build settings to replay input with no trigger delay, with the topic, store and checkpoints under ``folder``."""
    folder_defaults = {
        "work_dir": (folder / "work").path,
        "topic": {"path": (folder / "topic").path},
        "store": {"path": (folder / "store").path},
        "table_name": (
            None if folder.made_by_this_run else table_name_for(folder, "messages")
        ),
        "trigger_seconds": 0,
    }
    override_config = {
        key: asdict(value) if is_dataclass(value) else value
        for key, value in overrides.items()
    }
    return load_settings("local", folder_defaults, override_config)


def _resolve_mapping(spec: TypedMapping | str) -> TypedMapping:
    mapping = resolve_name(spec) if isinstance(spec, str) else spec
    if not isinstance(mapping, TypedMapping):
        raise TypeError(f"{spec!r} is no TypedMapping")
    return mapping


def _merge_config(base: Mapping[str, Any], top: Mapping[str, Any]) -> dict[str, Any]:
    merged = dict(base)
    for key, value in top.items():
        both_mappings = isinstance(value, Mapping) and isinstance(
            base.get(key), Mapping
        )
        merged[key] = _merge_config(base[key], value) if both_mappings else value
    return merged
