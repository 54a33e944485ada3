"""Byte-level BPE encoding and decoding of a corpus, without a shuffle.

Each task streams its texts through one encoder in fixed-size fragments. Short and long texts share the
same code path, and only the current input and output rows use memory proportional to text length.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from airtally.llm.bpe_merges import MergeList
from airtally.llm.bpe_pieces import END_OF_TEXT, character_kinds
from airtally.llm.bpe_transducer import END_ID, StreamDecoder, StreamEncoder
from airtally.llm.common.arrays import binary_array, chunk_slices, text_chunks
from airtally.llm.common.columns import text_or_empty
from airtally.llm.common.workers import WorkerSingleton

# Number of characters fed to the encoder, or token ids fed to the decoder, per call.
FRAGMENT_SIZE = 1 << 19

_TOKEN_ID_DTYPE = np.dtype("<u4")
_ENCODED_SCHEMA = "doc_id long, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"

Batches = Iterator[pa.RecordBatch]


def encode_bpe(
    documents: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens` and `ids` packed as little-endian uint32.

    The ids match the `tokenizers` library with no special-token insertion, truncation or padding. An added
    token that appears literally in a text is encoded as its own id. `with_decoded` also returns the `text`
    that `decode_bpe` would produce, in the same pass.

    Null or empty text yields no ids, and there is no length limit. Ties between pairs merge leftmost first.
    Each input row yields one output row, including duplicates and rows with a null `doc_id`, and empty
    input yields empty output. Other columns are ignored.
    """
    spark = documents.sparkSession
    merges = load_merge_list(tokenizer_path)
    encoder = WorkerSingleton(spark, partial(StreamEncoder, merges, character_kinds()))
    token_bytes = _broadcast_token_bytes(spark, merges)

    def encode_partition(batches: Batches) -> Batches:
        encoded_batches = _encode(encoder.get(), batches)
        return (
            _decode(token_bytes, encoded_batches) if with_decoded else encoded_batches
        )

    texts = documents.select(_doc_id(), text_or_empty().alias("text"))
    encoded_df = texts.mapInArrow(
        encode_partition, _DECODED_SCHEMA if with_decoded else _ENCODED_SCHEMA
    )
    n_tokens = expr(f"octet_length(ids) div {_TOKEN_ID_DTYPE.itemsize} AS n_tokens")
    return encoded_df.select("doc_id", n_tokens, *encoded_df.columns[1:])


def decode_bpe(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode rows of `doc_id` and `ids`, as packed by `encode_bpe`, into `doc_id` and `text`.

    Added tokens are kept. Null or empty `ids` decode to an empty string. Unknown ids and a truncated final
    id are skipped, and invalid UTF-8 is replaced with U+FFFD. Rows map one-to-one, as in `encode_bpe`.
    """
    spark = encoded_df.sparkSession
    token_bytes = _broadcast_token_bytes(spark, load_merge_list(tokenizer_path))
    ids_df = encoded_df.select(_doc_id(), coalesce("ids", lit(b"")).alias("ids"))
    return ids_df.mapInArrow(partial(_decode, token_bytes), _DECODED_SCHEMA).drop("ids")


def load_merge_list(tokenizer_path: str) -> MergeList:
    """Load the vocabulary and merges from a tokenizer file. Only the driver needs access to the file."""
    return MergeList.from_json(Path(tokenizer_path).read_bytes())


def _broadcast_token_bytes(spark: SparkSession, merges: MergeList) -> Broadcast:
    return spark.sparkContext.broadcast(pa.array(merges.spellings, pa.large_binary()))


def _doc_id() -> Column:
    return col("doc_id").cast("long")


def _encode(encoder: StreamEncoder, batches: Batches) -> Batches:
    # Reset the encoder, since the worker's previous task may have been interrupted mid-text.
    encoder.feed(END_OF_TEXT)
    for chunk in text_chunks(batches):
        stream = END_OF_TEXT.join([*chunk["text"].to_pylist(), ""])
        ids = np.concatenate(
            [encoder.feed(fragment) for fragment in _split_into_fragments(stream)],
            dtype=_TOKEN_ID_DTYPE,
        )
        end_indices = np.flatnonzero(ids == END_ID)
        packed_ids = binary_array(
            np.delete(ids, end_indices),
            np.append(0, end_indices - np.arange(len(end_indices))),
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": packed_ids})


def _decode(spellings: Broadcast, batches: Batches) -> Batches:
    decoder = StreamDecoder(spellings.value)

    def decode_ids(packed_ids: bytes) -> str:
        ids = np.frombuffer(
            packed_ids, _TOKEN_ID_DTYPE, len(packed_ids) // _TOKEN_ID_DTYPE.itemsize
        )
        return "".join(
            [*map(decoder.feed, _split_into_fragments(ids)), decoder.finish()]
        )

    for batch in batches:
        for chunk in (batch[row_slice] for row_slice in chunk_slices(batch["ids"])):
            yield chunk.append_column(
                "text", pa.array(map(decode_ids, chunk["ids"].to_pylist()), pa.string())
            )


def _split_into_fragments[Stream: (str, np.ndarray)](
    stream: Stream,
) -> Iterator[Stream]:
    return (
        stream[start : start + FRAGMENT_SIZE]
        for start in range(0, len(stream), FRAGMENT_SIZE)
    )
