"""Discovery of the jobs that run on a directory of tables, and of their reference SQL queries."""

import importlib
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from ratebook import plans, streaming

_JOB_PREFIX = "run_"
_JOB_PACKAGES = (plans, streaming)
_SHARED_VIEWS = Path(plans.__file__).parent / "shared_views.sql"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every ``run_NAME(spark, data_dir)`` job function, keyed by ``NAME``."""
    jobs = {}
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if name.startswith(_JOB_PREFIX):
                    jobs[name.removeprefix(_JOB_PREFIX)] = member
    return jobs


def prepend_shared_views(query: str) -> str:
    """Build a complete DuckDB statement by prepending the shared view definitions to a SELECT query."""
    return f"{_SHARED_VIEWS.read_text()}SELECT * FROM (\n{query})"


def load_sql_statements() -> dict[str, str]:
    """Return a complete DuckDB statement for each job that has a ``NAME.sql`` file, keyed by job name.

    The statements query views named after the tables. They are naive reference implementations, using long-format
    rows and full joins, against which the jobs' optimizations are verified.
    """
    files = (
        path
        for package in _JOB_PACKAGES
        for path in sorted(Path(package.__file__).parent.rglob("*.sql"))
    )
    return {
        path.stem: prepend_shared_views(path.read_text())
        for path in files
        if path != _SHARED_VIEWS
    }
