"""State cached in a Python worker across tasks. This only affects performance: a new worker rebuilds it."""

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from airtally.llm.common.arrays import span_hashes, string_bytes


class WorkerSingleton:
    """Lazily creates an object, such as a tokenizer, once per worker."""

    def __init__(self, spark: SparkSession, factory: Callable[[], object]):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self):
        """Return this worker's instance, creating it on first use."""
        state = self._slot.value
        if "instance" not in state:
            state["instance"] = pickle.loads(state["recipe"])()
        return state["instance"]


class WordCache:
    """Caches the 32-bit integers that `compute` returns for each word in a list.

    Words and results are stored in Arrow arrays, at a fifth of the size of Python objects. The cache is
    direct-mapped by word hash, so a newer word overwrites the slot on collision. It is cleared when full.
    """

    _SLOTS = 1 << 22

    def __init__(
        self, compute: Callable[[list[str]], list[bytes]], max_bytes: int = 48 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._clear()

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the integers for all the distinct words as one flat array, with each word's offsets."""
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._clear()
        data, offsets = string_bytes(vocabulary)
        slots = span_hashes(data, offsets[:-1], offsets[1:]) & (self._SLOTS - 1)
        entries = self._entries[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(entries), vocabulary).fill_null(True)
        )
        if len(misses):
            words = vocabulary.take(misses).cast(pa.string())
            results = pa.array(
                self._compute(words.to_numpy(zero_copy_only=False).tolist()),
                pa.binary(),
            )
            entries[misses] = self._entries[slots[misses]] = len(
                self._words
            ) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, words])
            self._results = pa.concat_arrays([self._results, results])
        data, offsets = string_bytes(self._results.take(entries))
        return data.view(np.int32), offsets // 4

    def _clear(self) -> None:
        self._entries = np.zeros(self._SLOTS, np.int32)
        self._words, self._results = pa.array([None], pa.string()), pa.array([b""])
