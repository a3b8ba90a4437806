"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallydesk import plans, streaming

Job = Callable[..., DataFrame]


def get_jobs() -> dict[str, Job]:
    """Return all jobs exported by `streaming` and the subpackages of `plans`, keyed by name."""
    plan_package_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if module.ispkg
    ]
    packages = [*map(importlib.import_module, plan_package_names), streaming]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def get_job_description(job: Job) -> str:
    """Return the first paragraph of a job's docstring as a single line."""
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())
