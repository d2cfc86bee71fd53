"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plumeledger.plans.analysis import queries as analysis
from plumeledger.plans.cleaning import queries as cleaning
from plumeledger.plans.corrections import queries as corrections
from plumeledger.plans.jobs import queries as jobs
from plumeledger.plans.models import queries as models
from plumeledger.plans.quality import queries as quality
from plumeledger.plans.reconcile import queries as reconcile
from plumeledger.plans.reporting import queries as reporting
from plumeledger.plans.streams import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        jobs,
        cleaning,
        reconcile,
        reporting,
        quality,
        analysis,
        corrections,
        streams,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
