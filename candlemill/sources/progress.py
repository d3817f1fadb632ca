"""Track a run's completed stages and their inputs so that the run can resume."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from candlemill.sources import folders
from candlemill.sources.inputs import InputTables
from candlemill.sources.stored import COMPLETE_MARKER

log = logging.getLogger(__name__)


class InputChangedError(RuntimeError):
    """Raised when a job's input has changed since its stored tables were initialized."""


class ProgressTracker:
    """Track the completed stages of a run, which is identified by its ``settings``.

    A stage's marker is written last, to a folder that the stage overwrites when it starts. Partial
    output, or output from a run with different settings, is therefore never treated as complete.
    """

    def __init__(self, spark: SparkSession, *settings: object) -> None:
        self._spark = spark
        self._marker = f"_FINISHED-{_hash_settings(settings)}"

    def once(self, folder: str, stage: Callable[[], object]) -> None:
        """Run a stage that writes to ``folder``, unless it has already completed."""
        if folders.exists(self._spark, f"{folder}/{self._marker}"):
            log.info("Keeping %s, which is finished", folder)
        else:
            self.anew(folder, stage)

    def anew(self, folder: str, stage: Callable[[], object]) -> None:
        """Run a stage that writes to ``folder``, even if it has already completed."""
        stage()
        folders.mark(self._spark, folder, self._marker)
        log.info("Finished %s", folder)


def pin_input(folder: str, inputs: InputTables, *tables: str) -> None:
    """Record a fingerprint of a job's input tables on its first run, and fail if it later changes.

    The job reads these tables only on its first run, so it would otherwise miss the change.
    """
    spark = inputs.spark
    fingerprint = _hash_settings(
        [folders.get_change_fingerprint(spark, inputs.path(table)) for table in tables]
    )
    pinned = folders.marked_subfolders(spark, f"{folder}/origin", COMPLETE_MARKER)
    if not pinned:
        folders.mark(spark, f"{folder}/origin/{fingerprint}", COMPLETE_MARKER)
    elif pinned != [fingerprint]:
        raise InputChangedError(
            f"{' or '.join(tables)} changed after {folder} was started. Send changes through the "
            "feed, or start again in a new output folder."
        )


def _hash_settings(settings: object) -> str:
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
