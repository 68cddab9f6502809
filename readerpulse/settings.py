"""Environment-specific settings, loaded from ``environments/<name>.toml``."""

import posixpath
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from importlib import resources
from pathlib import Path
from urllib.parse import urlparse

from readerpulse.sources.inputs import Source

_ENVIRONMENTS = resources.files("readerpulse") / "environments"


@dataclass(frozen=True)
class Settings:
    """Sources, output paths and feature flags for a weekly run. Each is documented in the environment files.

    ``export_dir`` may contain ``{run_date}`` to give each run its own directory of CSV extracts.
    """

    output_dir: str
    export_dir: str
    export_extracts: bool = False
    dashboard_views: bool = False
    legacy_faults: bool = False
    sources: Mapping[str, Source] = field(default_factory=dict)


def environments() -> list[str]:
    """Return the sorted names of the bundled environments."""
    filenames = (file.name for file in _ENVIRONMENTS.iterdir())
    return sorted(
        name.removesuffix(".toml") for name in filenames if name.endswith(".toml")
    )


def load_settings(environment: str, root: str) -> Settings:
    """Load settings by case-insensitive name or from a ``.toml`` file, resolving relative locations under ``root``."""
    if environment.endswith(".toml"):
        config_file = Path(environment)
    elif environment.lower() in environments():
        config_file = _ENVIRONMENTS / f"{environment.lower()}.toml"
    else:
        raise ValueError(
            f"Unknown environment {environment!r}; expected one of {environments()} or a .toml file"
        )

    def resolve_path(location: str) -> str:
        return location if urlparse(location).scheme else posixpath.join(root, location)

    config = tomllib.loads(config_file.read_text(encoding="utf-8"))
    config |= {
        name: resolve_path(config[name]) for name in ("output_dir", "export_dir")
    }
    config["sources"] = {
        table: Source(**source | {"location": resolve_path(source["location"])})
        for table, source in config.get("sources", {}).items()
    }
    return Settings(**config)
