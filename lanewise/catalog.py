"""Job registry, built by discovering ``run_`` functions."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from types import ModuleType
from typing import NamedTuple

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("lanewise.plans", "lanewise.streaming", "lanewise.models")
_PREFIX = "run_"


class Job(NamedTuple):
    """An entry point that takes a session, an input directory and options with defaults."""

    name: str
    run: Callable[..., DataFrame]

    @property
    def purpose(self) -> str:
        """The first line of the job's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def package(self) -> str:
        """The package that contains the job's module."""
        return self.run.__module__.rpartition(".")[0]

    @property
    def options(self) -> list[inspect.Parameter]:
        """The job's parameters after the session and the input directory."""
        return list(inspect.signature(self.run).parameters.values())[2:]

    def plain_sql(self) -> str | None:
        """Return the equivalent DuckDB query over the input tables, or None if there is none."""
        sql_file = resources.files(self.package) / f"{self.name}.sql"
        return (
            with_shared_ctes(sql_file.read_text("utf-8"))
            if sql_file.is_file()
            else None
        )


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs shared by all job queries to ``statement``."""
    shared_ctes = (resources.files("lanewise.plans") / "cleaned_orders.sql").read_text(
        "utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement})"


def discover_jobs(module: ModuleType) -> list[Job]:
    """Return the jobs defined in ``module``."""
    return [
        Job(name.removeprefix(_PREFIX), member)
        for name, member in vars(module).items()
        if name.startswith(_PREFIX) and member.__module__ == module.__name__
    ]


@cache
def jobs() -> dict[str, Job]:
    """Return all batch, streaming and model jobs by name, in module order."""
    registry = {}
    for package in map(import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            registry |= {
                job.name: job for job in discover_jobs(import_module(module.name))
            }
    return registry
