"""Discovery of the jobs that the CLI can run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "reports",
    "marts",
    "loading",
    "integrity",
    "generation",
    "streaming",
    "learning",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions that require only a session and a source."""
    jobs = {}
    for package in (importlib.import_module(f"dishlake.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs |= {
                name: obj
                for name, obj in vars(module).items()
                if _is_job(obj, module.__name__)
            }
    return jobs


def _is_job(obj: object, module_name: str) -> bool:
    if not inspect.isfunction(obj) or obj.__module__ != module_name:
        return False
    parameters = inspect.signature(obj).parameters.values()
    required_params = [p.name for p in parameters if p.default is p.empty]
    is_public = not obj.__name__.startswith("_")
    return is_public and required_params in (["spark", "source"], ["spark", "export"])
