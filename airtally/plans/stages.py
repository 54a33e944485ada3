"""Track a job's completed stages so that a rerun can resume from them."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from airtally.sources.tables import VersionedFolder

log = logging.getLogger(__name__)


class StageTracker:
    """Records the row counts and input versions of each stage's last completed run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def run(
        self, name: str, stage: Callable[[], dict[str, int]], *input_versions: str | int
    ) -> None:
        """Run an idempotent stage that returns row counts, unless it already completed for these inputs."""
        reports = self._reports(name)
        if reports.manifest().get("inputs") == list(input_versions):
            log.info("Stage %s is up to date: %s", name, self.row_counts(name))
            return
        row_counts = stage()
        reports.publish(inputs=input_versions, row_counts=row_counts)
        log.info("Stage %s finished: %s", name, row_counts)

    def row_counts(self, name: str) -> dict[str, int]:
        """Return the stage's last reported row counts, or an empty dict if it has never completed."""
        return self._reports(name).manifest().get("row_counts", {})

    def _reports(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/{name}")
