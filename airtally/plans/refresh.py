"""End-to-end incremental job: ingest new data, score it and publish current occupancy."""

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from airtally.ingest.store import MeasurementStore
from airtally.models.occupancy import Estimator
from airtally.plans.stages import StageTracker
from airtally.rooms.store import RoomStore
from airtally.sources.inputs import DataDir, InputCatalog
from airtally.sources.scratch import new_scratch_path, tidy_staging
from airtally.sources.tables import Table, VersionedFolder
from airtally.streaming.board import OccupancyBoard

log = logging.getLogger(__name__)

_INPUTS = (
    "messages",
    "measurements",
    "rooms",
    "room_changes",
    "room_models",
    "general_model",
)


@tidy_staging()
def refresh_occupancy(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Merge new messages and room changes, rescore the affected data and publish current occupancy.

    The first run seeds `output` with `measurements` and `rooms`, which are maintained there afterwards.
    Later runs read only new message files, and rescore only the affected hours and the rooms whose
    settings or models changed. Stages with unchanged inputs are skipped.
    """
    inputs, output = InputCatalog(spark, data_dir), output or new_scratch_path(
        spark, "refresh_occupancy"
    )
    reports_path = f"{output}/stage_reports"
    fingerprints = inputs.fingerprints(*_INPUTS)
    _check_changed_inputs(
        inputs, fingerprints, VersionedFolder(spark, f"{reports_path}/inputs")
    )
    measurement_store = MeasurementStore(spark, output)
    room_store = RoomStore(spark, output)
    measurements = measurement_store.measurements
    rooms = room_store.rooms

    def merge_messages() -> dict[str, int]:
        if not measurements.version():
            measurement_store.seed(inputs["measurements"])
        with inputs.unread(
            "messages", Table(spark, f"{output}/messages_read")
        ) as messages:
            return {
                **measurement_store.merge(messages)._asdict(),
                "rows": measurements.written().total,
            }

    def merge_room_changes() -> dict[str, int]:
        room_store.seed(inputs["rooms"])
        room_store.merge(inputs["room_changes"])
        # Rooms rarely change but are joined often, so compact once to avoid repeated merge-on-read.
        return {
            "rejected": room_store.rejects.written().total,
            "rows": rooms.compact().written().total,
        }

    stages = StageTracker(spark, reports_path)
    # The small room and model jobs would underuse the cluster, so run them concurrently with the large merge.
    with ThreadPoolExecutor(2) as pool:
        rooms_future = pool.submit(
            stages.run, "rooms", merge_room_changes, fingerprints["room_changes"]
        )
        estimator_future = pool.submit(
            lambda: Estimator(inputs["room_models"], inputs["general_model"])
        )
        stages.run("measurements", merge_messages, fingerprints["messages"])
        rooms_future.result()

    models_version = f"{fingerprints['room_models']} {fingerprints['general_model']}"
    board = OccupancyBoard(
        measurement_store,
        rooms.read(),
        str(rooms.version()),
        estimator_future.result(),
        models_version,
        output,
        ("room_name",),
    )

    def predict() -> dict[str, int]:
        board.catch_up_hours()
        board.catch_up_predictions()
        return {"rescored": board.predictions.written().last}

    def publish() -> dict[str, int]:
        board.catch_up_current()
        return {"rescored": board.current.written().last}

    versions = measurements.version(), rooms.version(), models_version
    stages.run("predictions", predict, *versions)
    stages.run("current_occupancy", publish, *versions)
    return board.read()


def _check_changed_inputs(
    inputs: InputCatalog, marks: dict[str, str], checkpoint: VersionedFolder
) -> None:
    manifest = checkpoint.manifest()
    seed_fingerprints = [marks["measurements"], marks["rooms"]]
    if changed := [
        name for name in marks if marks[name] != manifest.get("marks", {}).get(name)
    ]:
        inputs.check(*changed)
        checkpoint.publish(marks=marks, seeds=manifest.get("seeds", seed_fingerprints))
    if manifest.get("seeds", seed_fingerprints) != seed_fingerprints:
        log.warning(
            "The given measurements or rooms have changed since the first run copied them. Ignored."
        )
