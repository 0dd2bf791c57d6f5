"""Registry that exposes every query by name, e.g. `queries.tenant_overview(spark, source)`.

A query is a public function in the `plans` or `streaming` package whose only required parameters
are a session and a source. Functions named `read_...` are input helpers and are excluded.
"""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from tenantlens import plans, streaming

Query = Callable[..., DataFrame]


def _discover_queries() -> Iterator[tuple[str, Query]]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                if function.__module__ == module.name and _is_query(function):
                    yield name, function


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    takes_source = required in (["spark", "source"], ["spark", "source_dir"])
    return takes_source and not function.__name__.startswith(("_", "read_"))


QUERIES: dict[str, Query] = dict(sorted(_discover_queries()))


def __getattr__(name: str) -> Query:
    if name not in QUERIES:
        raise AttributeError(f"There is no query named {name}")
    return QUERIES[name]
