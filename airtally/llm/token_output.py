"""Tokenise a corpus into bit-packed files and read them back.

Documents are range-partitioned and sorted by id, and each task streams its partition to files in the
`token_files` format. A file is committed only once it is listed in the `manifest` Parquet table in the
same folder, so orphan files from failed or retried tasks are never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from airtally.llm.common import arrays
from airtally.llm.common.columns import text_or_empty
from airtally.llm.common.prefix_sums import with_exclusive_prefix_sums
from airtally.llm.common.staging import stored
from airtally.llm.common.workers import WorkerSingleton
from airtally.llm.text_encoder import TextEncoder
from airtally.llm.token_files import TokenFile, TokenFileWriter, required_bit_width
from airtally.sources.files import Location, get_task_filesystem

_WRITTEN_FILES_SCHEMA = "task long, part long, file string, first_doc_id long, n_documents long, n_tokens long"
_IDS_PER_READ = 1 << 19


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    ids_per_file: int = 1 << 28,
) -> None:
    """Encode each text without special tokens, append `end_id`, and write the tokens in `doc_id` order.

    `tokenizer_file` is a `tokenizers` JSON file. `folder` must not already contain a manifest and must
    be accessible through PyArrow from every executor. The writer rolls over to a new file shortly after
    reaching `ids_per_file` tokens, and never splits a document across files.

    Null or empty texts produce only `end_id`, and long texts are never truncated. Rows with a null
    `doc_id` sort first. Rows with duplicate ids are all written, ordered by text. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    target = Location(spark, folder)
    if (target / "manifest/_SUCCESS").exists():
        raise FileExistsError(f"{folder} already holds token files.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    bits = required_bit_width(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    encoder = WorkerSingleton(spark, partial(TextEncoder, tokenizer_json, end_id))

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(
        ordered.mapInArrow(
            partial(_write, encoder, target.uri(), bits, ids_per_file),
            _WRITTEN_FILES_SCHEMA,
        )
    )
    manifest = with_exclusive_prefix_sums(
        files, lit(0), ["task", "part"], number=lit(1), start=col("n_tokens")
    )
    manifest.drop("task", "part").write.mode("append").parquet(
        (target / "manifest").path
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` contains little-endian uint32 values that can be decoded with `numpy.frombuffer`.
    """
    source = Location(spark, folder)
    manifest = spark.read.parquet((source / "manifest").path)
    files = manifest.repartitionById(
        max(manifest.count(), 1), col("number").cast("int")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return files.mapInArrow(partial(_read_token_batches, source.uri()), schema)


def _write(
    encoder: WorkerSingleton,
    uri: str,
    bits: int,
    ids_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = get_task_filesystem(uri)
    filesystem.create_dir(folder)
    partition_id = TaskContext.get().partitionId()
    chunks = arrays.text_chunks(batches, min(2 * arrays.CHUNK_BYTES, ids_per_file))
    for part, first_chunk in enumerate(chunks):
        filename = f"tokens-{partition_id:06d}-{part:04d}-{uuid.uuid4().hex[:12]}.bin"
        with filesystem.open_output_stream(f"{folder}/{filename}") as stream:
            writer = TokenFileWriter(stream, bits)
            for chunk in chain([first_chunk], chunks):
                writer.add(chunk["doc_id"], *encoder.get().encode(chunk["text"]))
                if writer.n_tokens >= ids_per_file:
                    break
            writer.finish()
        entry = {
            "task": [partition_id],
            "part": [part],
            "file": [filename],
            "first_doc_id": first_chunk["doc_id"][:1],
        }
        yield pa.record_batch(
            entry | {"n_documents": [writer.n_documents], "n_tokens": [writer.n_tokens]}
        )


def _read_token_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = get_task_filesystem(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{folder}/{entry['file']}") as stream:
            reader = TokenFile(stream)
            batch_starts = arrays.run_starts(reader.starts[:-1] // _IDS_PER_READ)
            for start, stop in zip(
                batch_starts, [*batch_starts[1:], len(reader.doc_ids)]
            ):
                offsets = reader.starts[start : stop + 1]
                token_ids = arrays.binary_array(
                    reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                token_spans = {
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:stop],
                        **token_spans,
                        "ids": token_ids,
                    }
                )
