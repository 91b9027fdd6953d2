"""Registry of jobs by name, used by the CLI."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from reelmarket.jobs import (
    auditing,
    ingestion,
    maintenance,
    market,
    modelling,
    preparation,
    release_studies,
    reporting,
    star_schema,
    streams,
)

_MODULES = (
    ingestion,
    preparation,
    star_schema,
    maintenance,
    reporting,
    auditing,
    market,
    release_studies,
    modelling,
    streams,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
