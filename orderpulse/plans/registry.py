"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderpulse.plans import (
    audits,
    delivery,
    ingestion,
    kitchen,
    loading,
    operations,
    predictions,
    sales,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        loading,
        ingestion,
        streams,
        operations,
        sales,
        kitchen,
        delivery,
        audits,
        predictions,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
