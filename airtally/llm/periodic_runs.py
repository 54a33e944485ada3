"""Detect and collapse periodic runs: spans of text in which a word sequence repeats consecutively.

Degenerate generation and broken scrapers produce such loops, and a model trained on them learns to loop. All
texts in a chunk share one suffix array, where the same word maps to a different symbol in each text. No shuffle
is needed, and a text of n words takes O(n log n) comparisons regardless of how repetitive it is.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when

from airtally.llm.common.arrays import (
    CACHED_CHUNK_BYTES,
    list_array,
    lengths_to_offsets,
    split_words,
    text_chunks,
)
from airtally.llm.common.columns import text_or_empty
from airtally.llm.tandem_repeats import find_runs

MIN_WORDS = 6
MIN_EXPONENT = 4

_RUN_FIELDS = ["start", "length", "period"]
_SCHEMA = "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, text string"


def collapse_runs(
    documents: DataFrame, min_words: int = MIN_WORDS, min_exponent: float = MIN_EXPONENT
) -> DataFrame:
    """Collapse each run to its first period and return `doc_id`, `n_words`, `runs` and the collapsed `text`.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal span with
    minimal period `period` and a `length` of at least `min_words` words and `min_exponent` periods. Runs
    may overlap or nest, and are sorted by `start`, then `period`. Words that are not a repetition in any
    run are kept and joined with a single space.

    Null or empty text yields no runs and an empty string. Long texts are not truncated. The output has one
    row per input row, including duplicates and rows with a null `doc_id`; empty input yields empty output.
    Other columns are ignored.
    """
    if min_exponent < 2:
        raise ValueError("A run has at least two periods.")

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, CACHED_CHUNK_BYTES):
            columns = _collapse_batch(chunk["text"], min_words, min_exponent)
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(collapse_partition, _SCHEMA)


def max_exponent_run(runs: Column) -> Column:
    """Return the first run with the highest exponent (length / period, compared exactly), or null if none."""

    def pick_higher_exponent(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_higher_exponent)


def _collapse_batch(
    texts: pa.Array, min_words: int, min_exponent: float
) -> dict[str, pa.Array]:
    words = split_words(texts)
    n_words = np.bincount(words.owners, minlength=len(texts))
    # Insert a unique sentinel before each text and after the last one.
    word_positions = np.arange(len(words.ids)) + words.owners + 1
    text_starts = lengths_to_offsets(n_words + 1) + 1
    sequence = -1 - np.arange(text_starts[-1])
    sequence[word_positions] = words.owners * len(words.vocabulary) + words.ids

    runs = find_runs(sequence)
    is_long = runs.end - runs.start >= np.maximum(min_words, min_exponent * runs.period)
    start, end, period = (column[is_long] for column in runs)
    text_indices = np.searchsorted(text_starts, start, "right") - 1
    run_structs = pa.StructArray.from_arrays(
        [start - text_starts[text_indices], end - start, period], _RUN_FIELDS
    )

    repeat_starts, repeat_ends = (
        np.bincount(bounds, minlength=len(sequence)) for bounds in (start + period, end)
    )
    is_kept = np.cumsum(repeat_starts - repeat_ends)[word_positions] == 0
    n_kept = np.bincount(words.owners[is_kept], minlength=len(texts))
    return {
        "n_words": pa.array(n_words),
        "runs": list_array(
            run_structs, np.bincount(text_indices, minlength=len(texts))
        ),
        "text": pc.binary_join(
            list_array(words.vocabulary.take(words.ids[is_kept]), n_kept), " "
        ),
    }
