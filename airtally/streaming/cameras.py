"""Camera pipeline: publish each frame's head count and track which frames are past their retention period."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, try_element_at, when

from airtally.ingest.messages import head_count_messages
from airtally.sources.scratch import cached, staged
from airtally.sources.tables import Table
from airtally.streaming.uploads import UploadTracker
from airtally.vision.frames import RETENTION, with_expired

_DAY_FOLDER_PATTERN = r"\A\d{4}-\d\d-\d\d\z"


class CameraOutbox:
    """Manages the `outgoing_messages`, `expired_frames`, `retained_frames` and `skipped_files` tables.

    Each table records its last committed batch, so replaying a batch is idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, retention: timedelta = RETENTION
    ):
        self.retention = retention
        self.messages = Table(spark, f"{folder}/outgoing_messages")
        self.expired = Table(spark, f"{folder}/expired_frames")
        self.retained = Table(spark, f"{folder}/retained_frames")
        self.skipped = Table(spark, f"{folder}/skipped_files")

    def publish(self, frames: DataFrame, batch_number: int, id_column: str) -> None:
        """Publish each frame's `people` count and apply the retention policy.

        Frames with a null count produce no message but are still subject to expiry.
        """
        counted = frames.dropna(subset="people")
        self.messages.append_once(
            head_count_messages(counted, id_column, "captured_at"), batch_number
        )
        if self.retained.has_reached(batch_number):
            return
        # Each camera's latest frame is always retained, so expired frames do not need to be reread.
        candidates = frames.drop("people")
        if self.retained.version():
            candidates = candidates.unionByName(self.retained.read())
        with cached(with_expired(candidates, self.retention)) as flagged:
            self.expired.append_once(
                flagged.filter("expired").drop("expired"), batch_number
            )
            self.retained.replace(
                flagged.filter("NOT expired").drop("expired"), batch_number
            )

    def list_skipped(self, files: DataFrame, position: int) -> None:
        """Overwrite `skipped_files` with the given files, adding `reason` and `expired` columns."""
        reason = (
            when(col("size_bytes") == 0, "empty").otherwise("hidden").alias("reason")
        )
        frames = _files_to_frames(files, reason).unionByName(
            self.retained.read(), allowMissingColumns=True
        )
        with cached(frames):
            self.skipped.replace(
                with_expired(frames, self.retention).dropna(subset="reason"), position
            )


class PhotoProcessor:
    """Runs the camera pipeline on uploaded files. `count` replaces the `content` column with `people`.

    The camera ID is the name of the file's parent folder, or of its grandparent if the parent is a date such
    as `2025-06-17`. The capture time comes from the file name, falling back to the modification time.
    Unreadable files are recorded in `unreadable_files`.
    """

    def __init__(
        self,
        uploads: UploadTracker,
        count: Callable[[DataFrame], DataFrame],
        folder: str,
        batch_size: int | None,
    ):
        self.uploads = uploads
        self.count = count
        self.batch_size = batch_size
        self.outbox = CameraOutbox(uploads.spark, folder)
        self.unreadable = Table(uploads.spark, f"{folder}/unreadable_files")

    def turn(self, poll_number: int) -> None:
        """Finish any interrupted batch, then process newly uploaded photos."""
        if (
            files_version := self.uploads.files.version()
        ) and not self.outbox.retained.has_reached(files_version):
            self._publish(*self.uploads.last_batch())
        scan_result = self.uploads.look(poll_number)
        if scan_result is not None:
            for files, batch_number in self.uploads.new_batches(
                scan_result, self.batch_size
            ):
                self._publish(files, batch_number)
            self.uploads.advance(scan_result)
        if not self.outbox.skipped.has_reached(
            folders_version := self.uploads.folders.version()
        ):
            self.outbox.list_skipped(self.uploads.skipped(), folders_version)

    def _publish(self, files: DataFrame, batch_number: int) -> None:
        frames = staged(self.count(_files_to_frames(files, col("content"))))
        self.unreadable.append_once(
            frames.filter("people IS NULL").drop("people"), batch_number
        )
        self.outbox.publish(frames, batch_number, "path")


def _files_to_frames(files: DataFrame, extra_column: Column) -> DataFrame:
    parent, grandparent = (try_element_at("folders", lit(index)) for index in (-1, -2))
    device_id = (
        when(parent.rlike(_DAY_FOLDER_PATTERN), grandparent)
        .otherwise(parent)
        .alias("device_id")
    )
    return files.select(
        "path",
        device_id,
        coalesce("name_time", "modified_at").alias("captured_at"),
        extra_column,
    )
