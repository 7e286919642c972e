"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.jobs import (
    application,
    campaigns,
    exports,
    imports,
    marts,
    nightly,
    offers,
    predictions,
    publishing,
    quality,
    reports,
    restores,
    retention,
    segments,
    streams,
    updates,
)

Job = Callable[..., DataFrame]

_MODULES = (
    application,
    nightly,
    imports,
    exports,
    restores,
    quality,
    marts,
    offers,
    publishing,
    campaigns,
    updates,
    retention,
    segments,
    reports,
    streams,
    predictions,
)

# Every public function defined in a job module is registered as a job.
JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
