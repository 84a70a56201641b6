"""Registry of all built-in queries and their DuckDB SQL equivalents, where available."""

import inspect
import pkgutil
from importlib import import_module

from forecastframe import plans

QUERIES = [
    function
    for _, module_name, _ in pkgutil.iter_modules(plans.__path__)
    if module_name != "customs" and not module_name.endswith("_sql")
    for name, function in vars(import_module(f"{plans.__name__}.{module_name}")).items()
    if inspect.isfunction(function)
    and function.__module__ == f"{plans.__name__}.{module_name}"
    and not name.startswith("_")
]

STATEMENTS = {
    query: sql
    for query in QUERIES
    if (
        sql := getattr(
            import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
        )
    )
}
