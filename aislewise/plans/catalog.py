"""Job discovery and the reference SQL that defines the expected output of some jobs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from aislewise import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return this package's public functions that take ``spark`` and ``data_dir``, keyed by name in module order."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.name != "inputs"
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{module_name}")
        for module_name in module_names
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if _is_job(job, module.__name__)
    }


def get_reference_sql() -> dict[str, str]:
    """Return an equivalent DuckDB query over the input tables for each job with a uniquely defined result."""
    files = sorted(
        (resources.files(plans) / "sql").iterdir(), key=lambda file: file.name
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def _is_job(candidate: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(candidate)
        or candidate.__module__ != module_name
        or candidate.__name__.startswith("_")
    ):
        return False
    return list(inspect.signature(candidate).parameters)[:2] == ["spark", "data_dir"]
