"""Streaming jobs over a folder of tables.

Each job processes the available input files, at most `files_per_batch` per micro-batch, or the rows appended
by an upstream job, and returns its output table. If `every` is set, the job polls at that interval until it
is stopped. Rerunning a job with the same `output` resumes from its checkpoint.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airtally.features.incremental import FeatureStore
from airtally.ingest.message_log import MessageLog
from airtally.ingest.messages import co2_messages, head_count_messages
from airtally.ingest.store import DerivedTable, MeasurementStore
from airtally.models.occupancy import Estimator
from airtally.models.saved import keep_newest
from airtally.rooms.sessions import select_room
from airtally.rooms.store import RoomStore
from airtally.session import in_small_tasks
from airtally.sources.inputs import DataDir, InputCatalog
from airtally.sources.scratch import staged, tidy_staging
from airtally.sources.tables import Table
from airtally.streaming import devices
from airtally.streaming.board import RoomBoard
from airtally.streaming.cameras import CameraOutbox, PhotoProcessor
from airtally.streaming.display import Display
from airtally.streaming.estimates import EstimatePublisher
from airtally.streaming.live import LiveOccupancy
from airtally.streaming.rooms import LabelledReadings, RoomWindows
from airtally.streaming.runner import BatchHandler, StreamStep, StreamJob
from airtally.streaming.uploads import UploadTracker
from airtally.vision.frames import count_detected_people, with_people


def collect_measurements(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Deduplicate and store valid device messages, and quarantine invalid ones."""
    job = StreamJob(spark, "collect_measurements", output, every)
    store = MeasurementStore(spark, job.output)
    messages = InputCatalog(spark, data_dir).stream("messages", files_per_batch)
    job.run_batches(messages, lambda batch, _: store.merge(batch))
    return store.measurements.read()


def publish_co2_readings(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    single_topic: bool = False,
) -> DataFrame:
    """Convert logged sensor reads to device messages, dropping empty and zero values."""
    job = StreamJob(spark, "publish_co2_readings", output, every)
    messages = co2_messages(
        InputCatalog(spark, data_dir).stream("sensor_reads", files_per_batch),
        single_topic,
    )
    output_path = f"{job.output}/outgoing_co2_messages"
    job.run(messages.writeStream.format("parquet").option("path", output_path))
    return spark.read.schema(messages.schema).parquet(output_path)


@tidy_staging()
def publish_people_counts(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Publish head counts from recorded detections and track expired frames."""
    job = StreamJob(spark, "publish_people_counts", output, every)
    inputs = InputCatalog(spark, data_dir)
    people_counts = staged(
        count_detected_people(inputs["detections"], inputs["classes"])
    )
    outbox = CameraOutbox(spark, job.output)
    job.run_batches(
        inputs.stream("frames", files_per_batch),
        lambda batch, batch_number: outbox.publish(
            with_people(batch, people_counts), batch_number, "frame_id"
        ),
    )
    return outbox.messages.read()


def display_last_value(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain the latest payload per topic and the current CO2 display text."""
    job = StreamJob(spark, "display_last_value", output, every)
    table = Table(spark, f"{job.output}/last_values", ["topic"])
    messages = InputCatalog(spark, data_dir).stream("messages", files_per_batch)
    job.run_batches(
        devices.last_values(messages), lambda updates, _: table.upsert(updates)
    )
    return table.read()


def stream_sensor_to_display(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Run the CO2 display pipeline end to end: publish sensor reads to its topic and consume them.

    Returns the display log. The current display text can be read from `last_values` at any time.
    """
    job = StreamJob(spark, "stream_sensor_to_display", output, every)
    log = MessageLog(spark, job.output)
    display = Display(spark, job.output)

    def publish_reads(reads: DataFrame, batch_number: int) -> None:
        messages = co2_messages(reads.orderBy("read_at", "co2"), single_topic=True)
        log.publish(
            "sensor", messages.withColumnRenamed("read_at", "received_at"), batch_number
        )

    job.run_steps(
        _build_step(
            InputCatalog(spark, data_dir),
            "sensor_reads",
            files_per_batch,
            publish_reads,
        ),
        _build_step(
            InputCatalog(spark, job.output),
            "messages",
            files_per_batch,
            display.receive,
        ),
    )
    return display.history()


def stream_active_devices(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    *,
    as_of: datetime,
) -> DataFrame:
    """Track each device's last-seen time and report whether it is active at `as_of`."""
    job = StreamJob(spark, "stream_active_devices", output, every)
    table = Table(spark, f"{job.output}/last_seen", devices.DEVICE_KEY)
    job.run_steps(
        _build_device_step(InputCatalog(spark, data_dir), table, files_per_batch)
    )
    return devices.device_list(table.read(), as_of).select(
        *devices.DEVICE_KEY, "last_seen", "active"
    )


def stream_device_uptime(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Track the periods in which each device was active, and the outages between them."""
    job = StreamJob(spark, "stream_device_uptime", output, every)
    periods = Table(spark, f"{job.output}/uptime", devices.PERIOD_KEY)
    measurements = InputCatalog(spark, data_dir).stream("measurements", files_per_batch)
    job.run_batches(measurements, partial(devices.record_uptime, periods))
    return periods.read()


def stream_room_changes(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Merge form submissions into the room table, handling duplicate and out-of-order submissions."""
    job = StreamJob(spark, "stream_room_changes", output, every)
    inputs = InputCatalog(spark, data_dir)
    store = RoomStore(spark, job.output)
    store.seed(inputs["rooms"])
    job.run_batches(
        inputs.stream("room_changes", files_per_batch),
        lambda batch, _: store.merge(batch),
    )
    return store.rooms.read()


def stream_features(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain the feature table from raw device messages."""
    job = StreamJob(spark, "stream_features", output, every)
    inputs = InputCatalog(spark, data_dir)
    derived = FeatureStore(
        MeasurementStore(spark, job.output), inputs["rooms"], job.output
    )
    return _consume_messages(job, inputs.stream("messages", files_per_batch), derived)


def stream_occupancy(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain each room's current occupancy estimates from raw device messages."""
    job = StreamJob(spark, "stream_occupancy", output, every)
    inputs = InputCatalog(spark, data_dir)
    estimator = Estimator(inputs["room_models"], inputs["general_model"])
    occupancy = LiveOccupancy(
        job,
        inputs["rooms"],
        estimator,
        inputs.fingerprint("room_models", "general_model"),
    )
    return occupancy.follow(inputs.stream("messages", files_per_batch))


def publish_live_estimates(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Score each new CO2 reading with both models and record the estimates in an append-only table.

    Messages must arrive in ID order, except for duplicates. Late readings are not scored.
    """
    job = StreamJob(spark, "publish_live_estimates", output, every)
    inputs = InputCatalog(spark, data_dir)
    estimator = Estimator(inputs["room_models"], inputs["general_model"])
    publisher = EstimatePublisher(inputs["rooms"], estimator, job.output)
    job.run_batches(
        publisher.with_history(inputs.stream("messages", files_per_batch)),
        publisher.publish,
    )
    return publisher.estimates.read()


def stream_labels(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Join CO2 and camera messages to label readings incrementally while sessions are in progress."""
    job = StreamJob(spark, "stream_labels", output, every)
    inputs = InputCatalog(spark, data_dir)
    derived = LabelledReadings(
        MeasurementStore(spark, job.output), inputs["rooms"], job.output
    )
    return _consume_messages(job, inputs.stream("messages", files_per_batch), derived)


def stream_room_windows(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain per-room aggregates for live charts, using five-minute windows that slide every minute."""
    job = StreamJob(spark, "stream_room_windows", output, every)
    inputs = InputCatalog(spark, data_dir)
    derived = RoomWindows(
        MeasurementStore(spark, job.output), inputs["rooms"], job.output
    )
    return _consume_messages(job, inputs.stream("messages", files_per_batch), derived)


def publish_device_logs(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Publish logged sensor reads and head counts to one `messages` table for `collect_measurements`."""
    job = StreamJob(spark, "publish_device_logs", output, every)
    log = MessageLog(spark, job.output)
    job.run_steps(
        *_build_publisher_steps(InputCatalog(spark, data_dir), log, files_per_batch)
    )
    return log.messages.read()


def stream_devices_to_store(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the device pipeline end to end: publish the logs, ingest the messages and list the devices.

    Each stage streams from the previous stage's output table. Device activity is evaluated at `as_of`,
    which defaults to the latest stored timestamp.
    """
    job = StreamJob(spark, "stream_devices_to_store", output, every)
    output_catalog = InputCatalog(spark, job.output)
    store = MeasurementStore(spark, job.output)
    device_table = Table(spark, f"{job.output}/last_seen", devices.DEVICE_KEY)
    job.run_steps(
        *_build_publisher_steps(
            InputCatalog(spark, data_dir),
            MessageLog(spark, job.output),
            files_per_batch,
        ),
        _build_step(
            output_catalog,
            "messages",
            files_per_batch,
            lambda batch, _: store.merge(batch),
        ),
        _build_device_step(output_catalog, device_table, files_per_batch),
    )
    return devices.device_list(device_table.read(), as_of)


@in_small_tasks
@tidy_staging()
def stream_room_board(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Keep the live room board up to date as readings, room changes and new models arrive.

    The board is seeded from `measurements`, `rooms` and `general_model` only, then updated from four
    streams. If a room has several models, the most recently saved one is used.
    """
    job = StreamJob(spark, "stream_room_board", output, every)
    inputs = InputCatalog(spark, data_dir)
    board = RoomBoard(spark, job.output)
    board.seed(inputs["measurements"], inputs["rooms"], inputs["general_model"])
    board.catch_up()

    def build_board_step(
        table_name: str, merge_batch: Callable[[DataFrame], object]
    ) -> StreamStep:
        def process_batch(batch: DataFrame, _: int) -> None:
            merge_batch(batch)
            board.catch_up()

        return _build_step(inputs, table_name, files_per_batch, process_batch)

    job.run_steps(
        build_board_step("messages", board.store.merge),
        build_board_step("room_changes", board.room_store.merge),
        build_board_step("room_models", partial(keep_newest, board.room_models)),
        build_board_step("general_model", partial(keep_newest, board.general_model)),
    )
    return read_room_board(spark, job.output)


def read_room_board(
    spark: SparkSession, output: str, room_id: int | None = None
) -> DataFrame:
    """Read the board that `stream_room_board` writes to `output`, optionally filtered to one room.

    Works whether or not the job is running.
    """
    return select_room(RoomBoard(spark, output).board.read(), room_id)


def _build_step(
    inputs: InputCatalog, table: str, files_per_batch: int | None, handler: BatchHandler
) -> StreamStep:
    return StreamStep(table, partial(inputs.stream, table, files_per_batch), handler)


def _build_device_step(
    inputs: InputCatalog, device_table: Table, files_per_batch: int | None
) -> StreamStep:
    def build_totals_stream() -> DataFrame:
        return devices.device_totals(inputs.stream("measurements", files_per_batch))

    return StreamStep(
        "devices", build_totals_stream, lambda updates, _: device_table.upsert(updates)
    )


def _build_publisher_steps(
    inputs: InputCatalog, log: MessageLog, files_per_batch: int | None
) -> list[StreamStep]:
    def publish_reads(reads: DataFrame, batch_number: int) -> None:
        log.publish(
            "sensors",
            co2_messages(reads).withColumnRenamed("read_at", "received_at"),
            batch_number,
        )

    def publish_counts(frames: DataFrame, batch_number: int) -> None:
        id_bounds = map(lit, frames.agg(F.min("frame_id"), F.max("frame_id")).first())
        detections = inputs["detections"].filter(col("frame_id").between(*id_bounds))
        counts = with_people(
            frames, count_detected_people(detections, inputs["classes"])
        )
        messages = head_count_messages(counts, "captured_at")
        log.publish(
            "cameras",
            messages.withColumnRenamed("captured_at", "received_at"),
            batch_number,
        )

    return [
        _build_step(inputs, "sensor_reads", files_per_batch, publish_reads),
        _build_step(inputs, "frames", files_per_batch, publish_counts),
    ]


@tidy_staging()
def _consume_messages(
    job: StreamJob, messages: DataFrame, derived: DerivedTable
) -> DataFrame:
    def process_batch(batch: DataFrame, _: int) -> None:
        derived.store.merge(batch)
        derived.catch_up()

    job.run_batches(messages, process_batch)
    # Rooms or models may have changed since the last run, even if no new messages arrived.
    derived.catch_up()
    return derived.read()
