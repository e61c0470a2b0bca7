"""Job registry. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starmart.models import jobs as models
from starmart.plans import jobs as plans
from starmart.quality import jobs as quality
from starmart.reports import jobs as reports
from starmart.streaming import jobs as streaming
from starmart.warehouse import jobs as warehouse

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules`` that take ``data_dir``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
        and "data_dir" in inspect.signature(member).parameters
    }


JOBS = discover_jobs(plans, warehouse, reports, quality, streaming, models)
