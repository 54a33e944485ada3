"""Distributed training of any number of networks, each on any number of rows.

Every model is trained the same way. Its rows are hash-partitioned by id into shards of bounded size,
one replica is trained per shard in parallel, and the replicas are averaged at the intervals set by the
`Schedule` (McMahan et al., 2017). Averaging a single replica is a no-op, so single-shard models train
without interruption. State is checkpointed to shared storage after each interval, so losing an
executor only requires recomputing part of one interval.

Shard assignment, row order within shards and all random numbers are determined by the data and the
seed. Results are therefore independent of cluster size and input file layout.
"""

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from contextvars import copy_context
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    expr,
    format_string,
    isnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.features.changes import LABEL
from airtally.models import packing
from airtally.models.network import (
    DROPOUT,
    EPOCHS,
    LEARNING_RATE,
    PARAMETER_COUNT,
    CohortTrainer,
    TrainingSpec,
    Learner,
    initial_parameters,
)
from airtally.models.scaling import scaling_aggregates
from airtally.models.splits import SEED
from airtally.operators.salting import join_salted, with_salt, collect_salts
from airtally.session import rows_per_task, task_count
from airtally.sources.scratch import cached, staged, stage_bucketed

_SHARD_SCHEMA = (
    "model_id bigint, shard bigint, shards bigint, learning_rate double, dropout double, "
    "mean_label double, lane int, scaling array<double>, examples binary"
)
_PROGRESS_SCHEMA = (
    "model_id bigint, shard bigint, epochs bigint, row_count bigint, steps double, train_loss double, "
    "state array<double>"
)
_COPIES_PER_AVERAGE = 256
_SHARDS_PER_BATCH = 32
# Number of shards a task trains together in one vectorized cohort.
_COHORT_SIZE = 12
# Training is much slower per row than sorting, so its task count is multiplied by this factor.
_TRAINING_TASKS_PER_SORT = 4

# Training state takes 81 kB per model. Above this many models, use a shuffle join.
_MAX_BROADCAST_MODELS = 256
_LANE = ("model_id", "lane")
_LANES_PER_TASK = 4

SHARD_ROWS = 32_768
EPOCHS_PER_AVERAGE = 10


@dataclass(frozen=True)
class Schedule:
    """Settings for training length, sharding and averaging frequency.

    Larger shards take more steps per epoch; smaller shards use more cores. Replicas diverge fastest
    early in training (Lin et al., 2020), so they are averaged after epochs 1, 2, 4, 8 and so on, and at
    least every `epochs_per_average` epochs.
    """

    epochs: int = EPOCHS
    seed: int = SEED
    epochs_per_average: int = EPOCHS_PER_AVERAGE
    shard_rows: int = SHARD_ROWS

    def __post_init__(self):
        if min(self.epochs, self.epochs_per_average, self.shard_rows) < 1:
            raise ValueError("Epochs and shard sizes must be positive.")

    def intervals(self) -> list[range]:
        """Return the epoch range of each averaging interval."""
        boundaries = [0, 1]
        while boundaries[-1] < self.epochs:
            boundaries.append(
                min(
                    2 * boundaries[-1],
                    boundaries[-1] + self.epochs_per_average,
                    self.epochs,
                )
            )
        return [range(*bounds) for bounds in pairwise(boundaries)]


def with_single_model_id(rows: DataFrame) -> DataFrame:
    """Assign the same `model_id` to all rows."""
    return rows.withColumn("model_id", lit(0).cast("long"))


def describe_models(rows: DataFrame) -> DataFrame:
    """Return the training row count, scaling, mean label and default hyperparameters per `model_id`."""
    model_stats = (
        with_salt(rows, "measurement_id")
        .groupBy("model_id")
        .agg(
            F.count("*").alias("train_rows"),
            avg(LABEL).alias("mean_label"),
            *scaling_aggregates(),
            collect_salts(),
        )
    )

    def round_unless_constant(mean: Column, scale: Column) -> Column:
        return when(scale == 1, mean).otherwise(_round_significant(mean))

    return model_stats.withColumns(
        {
            "mean": zip_with("mean", "scale", round_unless_constant),
            "scale": transform("scale", _round_significant),
            "mean_label": _round_significant(col("mean_label")),
            "learning_rate": lit(LEARNING_RATE),
            "dropout": lit(DROPOUT),
        }
    )


def fit_networks(
    rows: DataFrame,
    models: DataFrame,
    schedule: Schedule,
    start: np.ndarray | None = None,
    every_epoch: bool = False,
) -> DataFrame:
    """Train each model in `models` (from `describe_models`) on the `rows` with its `model_id`.

    Returns `models` with `parameters`, `train_loss`, `epochs` and `seed` for the final epoch, or for all
    epochs if `every_epoch` is set. Parameters are initialized from `start` if given, otherwise randomly.
    No clipping is applied; the job fails if the weights become non-finite. If `rows` has no `model_id`,
    every model describes the full dataset and is trained on all of it.
    """
    models = staged(
        models.withColumn("shards", ceil(col("train_rows") / schedule.shard_rows))
    )
    model_count, sharded_count, max_shards, row_count, sharded_row_count = (
        models.selectExpr(
            "count(*)",
            "count_if(shards > 1)",
            "coalesce(max(shards), 1)",
            "coalesce(sum(train_rows), 0)",
            "coalesce(sum(train_rows) FILTER (WHERE shards > 1), 0)",
        ).first()
    )

    def train(shards: DataFrame, epochs: range, resumable: bool = True) -> DataFrame:
        return _train(shards, epochs, schedule.seed, start, every_epoch, resumable)

    def with_settings(df: DataFrame, condition: str, count: int) -> DataFrame:
        seed = lit(schedule.seed).cast("long").alias("seed")
        settings = struct(*models.drop("model_id", "salts").columns, seed).alias(
            "settings"
        )
        return df.join(
            _broadcast_if_small(
                models.where(condition).select("model_id", settings), count
            ),
            "model_id",
        )

    shards = _Shards(rows, models, sharded_count, row_count)
    checkpoints = []
    sharded = shards.rows.where("shards > 1")
    unsharded = shards.rows.where("shards = 1")
    if model_count > _MAX_BROADCAST_MODELS:
        unsharded = unsharded.repartition(
            _training_task_count(rows.sparkSession, row_count - sharded_row_count),
            "model_id",
        )
    # Join the settings before training, since the examples are smaller than the trained parameters.
    unsharded = with_settings(unsharded, "shards = 1", model_count - sharded_count)
    unsharded = train(unsharded, range(schedule.epochs), resumable=False)
    with ThreadPoolExecutor(1) as pool, ExitStack() as stack:
        # Train a few single-shard models concurrently on idle cores. With many, staging them costs too much.
        is_mixed = 0 < sharded_count < model_count <= _MAX_BROADCAST_MODELS
        unsharded_future = is_mixed and pool.submit(
            copy_context().run, staged, unsharded
        )
        if 0 < sharded_count <= _MAX_BROADCAST_MODELS < model_count:
            # The files mostly contain single-shard models, so file sizes do not reflect this workload.
            num_tasks = _training_task_count(
                rows.sparkSession, sharded_row_count // _TRAINING_TASKS_PER_SORT
            )
            partition_id = expr(f"int(pmod(hash(model_id) + shard, {num_tasks}))")
            sharded = stack.enter_context(
                cached(sharded.repartitionById(num_tasks, partition_id))
            )
        train_input = sharded
        for epochs in schedule.intervals() if sharded_count else ():
            checkpoints.append(
                staged(_average_replicas(train(train_input, epochs), max_shards))
            )
            averaged = checkpoints[-1].where(col("epochs") == epochs.stop)
            train_input = shards.with_states(sharded, averaged, schedule.shard_rows)
        results = unsharded_future.result() if unsharded_future else unsharded

    if checkpoints:
        results = results.union(
            with_settings(
                reduce(DataFrame.union, checkpoints), "shards > 1", sharded_count
            )
        )
    selected = results.where(col("epochs") >= (1 if every_epoch else schedule.epochs))
    parameters = F.slice("state", 1, PARAMETER_COUNT).alias("parameters")
    return selected.select(
        "model_id", col("epochs").cast("int"), "train_loss", parameters, "settings.*"
    )


def _training_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that is a multiple of the core count, to avoid stragglers."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(
        1, math.ceil(_TRAINING_TASKS_PER_SORT * rows / (cores * rows_per_task(spark)))
    )


def _broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    return broadcast(df) if count <= _MAX_BROADCAST_MODELS else df


def _round_significant(value: Column) -> Column:
    """Round to ten significant digits to remove summation-order noise, which training would amplify."""
    return format_string("%.9e", value).cast("double")


class _Shards:
    """Training examples, shuffled once and staged as `rows`: one row per shard, with a matrix sorted by id.

    After that, only model states are transferred. With few models, states are broadcast. Otherwise, shards are
    bucketed by model and lane (a salt), and each state is shuffled to its model's lanes. A model has one lane per
    shard, capped at a few per task, so even the largest model uses all tasks while replication stays bounded.
    """

    def __init__(
        self, rows: DataFrame, models: DataFrame, sharded_count: int, row_count: int
    ):
        num_tasks = task_count(rows.sparkSession, row_count)
        self._lanes = (
            _LANES_PER_TASK * num_tasks
            if sharded_count > _MAX_BROADCAST_MODELS
            else None
        )
        entries = _entries(rows, models, sharded_count)
        if self._lanes:
            entries = entries.withColumn("lane", expr(f"int(shard % {self._lanes})"))
            self.rows = stage_bucketed(
                _packed(entries.repartition(num_tasks, *_LANE)), num_tasks, *_LANE
            )
        else:
            # Shards are small but slow to train, so when there are few, assign them round-robin to avoid skew.
            entries = entries.withColumn(
                "lane", expr(f"int(pmod(hash(model_id) + shard, {num_tasks}))")
            )
            self.rows = staged(_packed(entries.repartitionById(num_tasks, "lane")))

    def with_states(
        self, sharded: DataFrame, averaged: DataFrame, shard_rows: int
    ) -> DataFrame:
        """Inner join each row of `sharded` to its model's `steps` and `state` from `averaged`."""
        state_cols = "model_id", "steps", "state"
        if not self._lanes:
            return sharded.join(broadcast(averaged.select(*state_cols)), "model_id")
        lanes_expr = f"sequence(0, int(least(ceil(row_count / {shard_rows}), {self._lanes})) - 1)"
        replicated_states = averaged.selectExpr(
            *state_cols, f"explode({lanes_expr}) AS lane"
        )
        return sharded.join(replicated_states.hint("shuffle_hash"), list(_LANE))


def _entries(rows: DataFrame, models: DataFrame, sharded_count: int) -> DataFrame:
    """Return each shard's examples, plus one settings entry for each model trained on that shard.

    Every entry has `values` and an `id` (the measurement or model id). `shards` is only set on settings entries.
    """
    models = models.withColumn("id", col("model_id"))
    sizes = models.where("shards > 1").select("model_id", "shards", "salts")
    if "model_id" not in rows.columns:
        rows = with_single_model_id(rows)
        models = with_single_model_id(models)
        sizes = with_single_model_id(sizes).limit(1)
    rows = join_salted(
        with_salt(rows, "measurement_id"),
        _broadcast_if_small(sizes, sharded_count),
        "model_id",
        "left",
    )
    examples = rows.select(
        "model_id",
        expr("pmod(xxhash64(measurement_id), coalesce(shards, 1)) AS shard"),
        col("measurement_id").alias("id"),
        packing.example().alias("values"),
    )
    values_expr = "array(learning_rate, dropout, mean_label) || mean || scale AS values"
    shard_expr = "explode(sequence(0, shards - 1)) AS shard"
    settings = models.selectExpr("model_id", shard_expr, "id", values_expr, "shards")
    return examples.unionByName(settings, allowMissingColumns=True)


def _packed(entries: DataFrame) -> DataFrame:
    """Pack entries into one row per model and shard. Most shards are tiny, so slice them from Arrow batches."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA)))

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in filter(len, batches):
            keys = np.column_stack(
                [batch[name].to_numpy() for name in ("model_id", "shard", "lane")]
            )
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            payload = batch.select(["id", "shards", "values"])
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield keys[start].tolist(), payload.slice(start, stop - start)

    def build_shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (_, shard_id, lane), group in groupby(
            split_by_shard(batches), itemgetter(0)
        ):
            settings, ids, values = [], [], []
            for _, chunk in group:
                num_settings = len(chunk) - chunk["shards"].null_count
                settings += chunk.slice(0, num_settings).to_pylist()
                ids.append(chunk["id"].to_numpy()[num_settings:])
                values.append(
                    chunk["values"]
                    .slice(num_settings)
                    .flatten()
                    .to_numpy(zero_copy_only=False)
                )
            if any(map(len, values)):
                examples = packing.pack(np.concatenate(ids), np.concatenate(values))
                for model_id, num_shards, setting_values in map(dict.values, settings):
                    yield model_id, shard_id, num_shards, *setting_values[
                        :3
                    ], lane, setting_values[3:], examples

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batched(build_shard_rows(batches), _SHARDS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(records, row_type))

    # Spark sorts fastest when the leading sort key has high cardinality.
    shard_hash = xxhash64("model_id", "shard")
    sorted_entries = entries.sortWithinPartitions(
        shard_hash, "model_id", "shard", isnull("shards")
    )
    return sorted_entries.mapInArrow(pack_partition, _SHARD_SCHEMA)


def _train(
    shards: DataFrame,
    epochs: range,
    seed: int,
    start: np.ndarray | None,
    every_epoch: bool,
    resumable: bool,
) -> DataFrame:
    """Train on each shard for the given epochs, resuming from the `state` column if present.

    The output state includes optimizer moments only if `resumable`. Any `settings` column is passed through.
    """
    state_slice = slice(None if resumable else PARAMETER_COUNT)
    passthrough_fields = [
        field for field in shards.schema.toNullable() if field.name == "settings"
    ]

    def build_learner(shard: pa.StructScalar) -> Learner:
        if "state" in shard:
            return Learner(
                shard["state"].values.to_numpy().copy(), shard["steps"].as_py()
            )
        if start is None:
            return Learner.starting_from(
                initial_parameters(seed, shard["mean_label"].as_py())
            )
        return Learner.starting_from(start)

    def train_cohort(cohort: tuple[pa.StructScalar, ...]) -> Iterator[pa.RecordBatch]:
        keys = [(shard["model_id"].as_py(), shard["shard"].as_py()) for shard in cohort]
        specs = list(map(build_training_spec, cohort))
        trainer = CohortTrainer(specs)
        for epoch in epochs:
            losses = trainer.train_epoch(
                [np.random.default_rng([seed, shard_id, epoch]) for _, shard_id in keys]
            )
            for i, key in enumerate(keys) if every_epoch or epoch == epochs[-1] else ():
                steps, state = trainer.progress(i)
                yield _progress_batch(
                    *key,
                    epoch + 1,
                    len(specs[i].examples),
                    steps,
                    losses[i],
                    state[state_slice],
                )

    def build_training_spec(shard: pa.StructScalar) -> TrainingSpec:
        examples = packing.unpack(
            shard["examples"].as_py(), shard["scaling"].values.to_numpy()
        )
        return TrainingSpec(
            build_learner(shard),
            examples,
            shard["learning_rate"].as_py(),
            shard["dropout"].as_py(),
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_shards = sorted(
                batch.to_struct_array(),
                key=lambda row: -packing.size(row["examples"].as_py()),
            )
            for cohort in batched(sorted_shards, _COHORT_SIZE):
                trained = pa.concat_batches(list(train_cohort(cohort)))
                if passthrough_fields:
                    source_indices = pc.index_in(trained["model_id"], batch["model_id"])
                    trained = trained.append_column(
                        "settings", batch["settings"].take(source_indices)
                    )
                yield trained

    return shards.mapInArrow(
        train_partition,
        StructType([*StructType.fromDDL(_PROGRESS_SCHEMA), *passthrough_fields]),
    )


def _average_replicas(progress: DataFrame, num_replicas: int) -> DataFrame:
    """Average each model's replicas, weighted by row count, using tree aggregation with bounded fan-in."""
    keys = "model_id", "parent", "epochs"

    def average_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("shard")
        row_counts = group["row_count"].to_numpy()
        states = (
            group["state"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        )
        columns = group["steps"].to_numpy(), group["train_loss"].to_numpy(), states
        means = (np.average(values, axis=0, weights=row_counts) for values in columns)
        return pa.table(
            _progress_batch(
                *(group[name][0].as_py() for name in keys), row_counts.sum(), *means
            )
        )

    while num_replicas > 1:
        groups = progress.withColumn("parent", expr(f"shard div {_COPIES_PER_AVERAGE}"))
        progress = groups.groupBy(*keys).applyInArrow(average_group, _PROGRESS_SCHEMA)
        num_replicas = math.ceil(num_replicas / _COPIES_PER_AVERAGE)
    return progress


def _progress_batch(
    model_id: int,
    shard: int,
    epochs: int,
    row_count: int,
    steps: float,
    train_loss: float,
    state: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "model_id": [model_id],
            "shard": [shard],
            "epochs": [epochs],
            "row_count": [row_count],
            "steps": [float(steps)],
            "train_loss": [train_loss],
            "state": [state.copy()],
        }
    )
