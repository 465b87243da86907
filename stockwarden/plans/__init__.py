"""Jobs: functions that take a SparkSession and an input directory and return a DataFrame.

Jobs that apply thresholds take a ``policy``. Jobs that write tables take a ``warehouse`` output
directory, which defaults to a new scratch directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stockwarden.plans import (
    detection,
    drills,
    flagging,
    inventory,
    layers,
    live,
    master_data,
    profiling,
    repair,
)

JOB_MODULES = (
    layers,
    flagging,
    master_data,
    profiling,
    detection,
    repair,
    inventory,
    drills,
    live,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
