"""Ready-made jobs and reports. Each takes a session and a folder of input tables.

A query always works out its own result. What it builds on, such as the clean tables or the saved
model, it reads from the lake, where a `Workspace` first stores whatever is absent or outdated.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Every query by name: the public functions of this package's subpackages."""
    areas = (each.name for each in pkgutil.iter_modules(__path__) if each.ispkg)
    modules = (importlib.import_module(f"{__name__}.{area}") for area in areas)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
