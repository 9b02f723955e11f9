"""Discovery of the library's jobs by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from matchloom import plans, streaming

_JOB_PREFIX = "run_"


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming ``run_<name>(spark, data_dir)`` functions, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    name.startswith(_JOB_PREFIX)
                    and member.__module__ == module_info.name
                ):
                    jobs[name.removeprefix(_JOB_PREFIX)] = member
    return jobs
