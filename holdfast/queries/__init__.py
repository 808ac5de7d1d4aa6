"""Reports and jobs as functions of ``(spark, source)``, where ``source`` is the input directory.

Each function wires input tables to operators and jobs with default settings. Jobs write to a new
directory under ``spark.checkpoint.dir``; use ``holdfast.plans`` or the CLI to set the output path.
A module's ``<module>_sql`` counterpart holds the DuckDB reference queries used by the tests.
"""

import inspect
from collections.abc import Callable
from datetime import date, datetime, time
from importlib import import_module

AREAS = (
    "warehouse",
    "history",
    "loading",
    "exploration",
    "features",
    "modelling",
    "scores",
    "dashboards",
    "streams",
)

REPORT_DATE = date(2024, 2, 15)
LOAD_TIME = datetime.combine(REPORT_DATE, time.min)
SESSION_LOG_START = date(2023, 8, 1)


def get_named_queries() -> dict[str, Callable]:
    """Return all query functions, keyed by ``<area>.<function>``."""
    queries = {}
    for area in AREAS:
        module = import_module(f"{__name__}.{area}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[f"{area}.{name}"] = function
    return queries
