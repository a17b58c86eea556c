"""The jobs that the library offers, and their statements in SQL."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

_PACKAGES = ("podium.plans", "podium.streaming")
_HELPER_MODULES = {"inputs", "runner"}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job by name. Each takes a session and a folder of tables, then its own options."""
    modules = [
        import_module(f"{package}.{module.name}")
        for package in _PACKAGES
        for module in pkgutil.iter_modules(import_module(package).__path__)
        if module.name not in _HELPER_MODULES
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions that a module defines."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """The jobs that SQL can state, in DuckDB's dialect: a second, independent definition for the tests.

    Each lies in the ``sql`` folder beside its job, under the job's name, and reads the tables as views.
    """
    files = sorted(
        (
            file
            for package in _PACKAGES
            for file in (resources.files(package) / "sql").iterdir()
        ),
        key=str,
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}
