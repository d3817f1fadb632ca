"""Registry of jobs by name, used by the CLI and other generic job runners."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from candlemill.plans import (
    audits,
    comovement,
    deliveries,
    extract,
    investing,
    layers,
    learning,
    market,
    refresh,
    reports,
    signals,
    steps,
    strategies,
    updates,
)
from candlemill.streaming import bars, feed, files

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    refresh,
    reports,
    extract,
    layers,
    investing,
    strategies,
    market,
    signals,
    comovement,
    audits,
    deliveries,
    updates,
    feed,
    bars,
    files,
    learning,
    steps,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
