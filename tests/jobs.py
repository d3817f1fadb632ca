"""Jobs that need only the input tables and no landing directory (``files_dir``)."""

import inspect

from candlemill.catalog import JOBS, Job


def _requires_folder(job: Job) -> bool:
    files_dir_param = inspect.signature(job).parameters.get("files_dir")
    return files_dir_param is not None and files_dir_param.default is not None


TABLE_JOBS = {name: job for name, job in JOBS.items() if not _requires_folder(job)}
