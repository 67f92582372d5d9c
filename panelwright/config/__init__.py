"""Job configuration. The TOML files in this package are the defaults; callers may pass their own."""

import tomllib
from collections.abc import Mapping
from pathlib import Path
from typing import Any

Config = Mapping[str, Any] | str | Path | None


def load_config(config: Config, default: str) -> Mapping[str, Any]:
    """Return ``config`` if it is a mapping; otherwise load that TOML path, or the packaged ``default`` if unset."""
    if isinstance(config, Mapping):
        return config
    path = Path(config) if config else Path(__file__).with_name(f"{default}.toml")
    return tomllib.loads(path.read_text(encoding="utf-8"))
