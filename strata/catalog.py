"""Discover the library's retail jobs by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = "audit changes estimates graphs layers models plans quality reports streaming".split()


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. A job is a public function that requires exactly ``spark`` and ``data_dir``."""
    jobs = {}
    for package in map(import_module, (f"strata.{name}" for name in JOB_PACKAGES)):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if (
                    function.__module__ == module_info.name
                    and required == ["spark", "data_dir"]
                    and name[0] != "_"
                ):
                    jobs[name] = function
    return jobs
