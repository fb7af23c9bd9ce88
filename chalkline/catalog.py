"""Catalog of named queries: public functions taking `(spark, data_dir)` that return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from chalkline import audits, details, models, plans, reports, streaming

Query = Callable[..., DataFrame]


def get_all_queries() -> dict[str, Query]:
    return discover_queries(plans, streaming, details, audits, reports, models)


def discover_queries(*packages: ModuleType) -> dict[str, Query]:
    queries = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), _is_query
            )
            queries.update(
                (name, query)
                for name, query in members
                if query.__module__ == module_info.name
            )
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_query_parameters = [*signature.parameters][:2] == ["spark", "data_dir"]
    return has_query_parameters and signature.return_annotation is DataFrame
