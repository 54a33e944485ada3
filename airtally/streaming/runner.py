"""Start streaming queries and await their termination."""

from collections.abc import Callable
from datetime import timedelta
from itertools import count
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtally.session import with_defaults
from airtally.sources.files import Location
from airtally.sources.inputs import small_table
from airtally.sources.scratch import new_scratch_path, tidy_staging

# Called with a micro-batch and its 1-based batch number, which persists across restarts.
BatchHandler = Callable[[DataFrame, int], object]

_POLL_SECONDS = 0.5

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# RocksDB keeps state off-heap, and changelog checkpointing persists only the keys that a batch changed.
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": _ROCKSDB,
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamStep(NamedTuple):
    """One streaming query in a job. `open` is called after the preceding steps have written their tables."""

    name: str
    open: Callable[[], DataFrame]
    handle: BatchHandler


class StreamJob:
    """Streaming queries that store their checkpoints alongside their tables in the `output` directory.

    The queries process all available files or, if `every` is set, poll for new ones until stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output: str | None,
        every: timedelta | None,
    ):
        self.spark = spark
        self.output = output or new_scratch_path(spark, name)
        self.checkpoint = Location(spark, f"{self.output}/checkpoints/{name}")
        self.every = every
        # Tables do not support concurrent writers, so this lock serializes the job's batch handlers.
        self._turn = Lock()

    def has_begun(self, step_name: str) -> bool:
        """Return whether the named step has committed at least one batch."""
        return self._last_batch(step_name, "commits") >= 0

    def run(self, writer: DataStreamWriter) -> None:
        """Start a single streaming query and await its termination."""
        _await_any_termination([self._start(writer, "", self.every)])

    def run_batches(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Pass each micro-batch to `handler`. For aggregations, a batch contains only the updated rows."""
        self.run_steps(StreamStep("", lambda: stream, handler))

    def run_steps(self, *steps: StreamStep) -> None:
        """Process each step's backlog in order, then keep all steps running if `every` is set.

        A step that has never received a file gets an empty batch 0 so that its tables are created.
        A stateful step must fully evaluate every batch, even one whose rows it has already written.
        """
        writers = {step.name: self._work_off(step) for step in steps}
        if self.every is not None:
            _await_any_termination(
                [
                    self._start(writer, name, self.every)
                    for name, writer in writers.items()
                ]
            )

    def run_turns(self, poll: Callable[[int], object]) -> None:
        """Run a job that discovers its own input: call `poll` with 0, then 1, 2, ... if `every` is set."""
        poll_numbers = count()
        poll_with_cleanup = tidy_staging()(poll)
        poll_with_cleanup(next(poll_numbers))
        if self.every is not None:
            clock = self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
            )
            writer = clock.writeStream.foreachBatch(
                lambda *_: poll_with_cleanup(next(poll_numbers))
            )
            _await_any_termination([self._start(writer, "clock", self.every)])

    def _work_off(self, step: StreamStep) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with self._turn, tidy_staging():
                step.handle(batch, batch_id + 1)

        stream = step.open()
        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        # A query on another job's table stops after one batch, even if it only replays an uncommitted one.
        was_interrupted = self._last_batch(step.name, "offsets") > self._last_batch(
            step.name, "commits"
        )
        for _ in range(1 + was_interrupted):
            _await_any_termination([self._start(writer, step.name, None)])
        if not self.has_begun(step.name):
            process_batch(small_table(self.spark, [], stream.schema.toDDL()), -1)
        return writer

    def _last_batch(self, step_name: str, log_name: str) -> int:
        return max(
            map(int, (self.checkpoint / step_name / log_name).names("[0-9]*")),
            default=-1,
        )

    def _start(
        self, writer: DataStreamWriter, step_name: str, every: timedelta | None
    ) -> StreamingQuery:
        if every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
        # A streaming query copies the session configuration when it starts.
        with with_defaults(self.spark, _STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", (self.checkpoint / step_name).path
            ).start()


def _await_any_termination(queries: list[StreamingQuery]) -> None:
    """Wait until any query finishes or fails, then stop the others."""
    try:
        while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()
