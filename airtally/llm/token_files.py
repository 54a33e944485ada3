"""Reader and writer for bit-packed token id files.

File layout, in order (all values are little-endian):

    blocks          `block_ids` token ids each (the last may be shorter), `bits` bits per id, LSB first
    block offsets   int64, the byte offset of each block, plus the end offset of the last
    starts          int64, the token offset of each document, plus the end offset of the last
    document ids    int64; the first `n_null_ids` documents have a null id, stored as 0
    footer          "TOKPACK1", then bits, block_ids, n_blocks, n_documents, n_null_ids as int64

The reader depends only on NumPy and PyArrow, so training jobs can use it without Spark.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from airtally.llm.common.arrays import lengths_to_offsets

_MAGIC = b"TOKPACK1"
_FOOTER = "<8s5q"
_FOOTER_BYTES = struct.calcsize(_FOOTER)


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id below `vocabulary_size`."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack each group of eight ids into `bits` bytes, zero-padding the last group if needed."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bits):
        raise ValueError(f"An id does not fit into {bits} bits.")
    groups = np.pad(ids.astype(np.uint32), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane, byte, shift in _id_byte_overlaps(bits):
        shifted = groups[:, lane] >> shift if shift >= 0 else groups[:, lane] << -shift
        packed[:, byte] |= shifted.astype(np.uint8)
    return packed.tobytes()


def unpack_ids(data: bytes, bits: int) -> np.ndarray:
    """Unpack the ids encoded by `pack_ids`, including any padding."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    groups = np.zeros((len(packed), 8), "<u4")
    for lane, byte, shift in _id_byte_overlaps(bits):
        byte_values = packed[:, byte].astype(np.uint32)
        groups[:, lane] |= byte_values << shift if shift >= 0 else byte_values >> -shift
    return groups.ravel() & np.uint32((1 << bits) - 1)


def _id_byte_overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield (id index, byte index, byte's bit offset relative to the id) for each id/byte overlap in a group."""
    for lane in range(8):
        for byte in range(lane * bits // 8, ((lane + 1) * bits + 7) // 8):
            yield lane, byte, 8 * byte - lane * bits


class TokenFileWriter:
    """Streams documents to a token file, buffering only the index and the current partial block."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_ids: int = 8192):
        if not 1 <= bits <= 32 or block_ids < 8 or block_ids % 8:
            raise ValueError(
                "An id takes 1 to 32 bits, and a block a positive multiple of 8 ids."
            )
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.empty(0, np.int32)
        self._doc_ids = [np.empty(0, np.int64)]
        self._lengths = [np.empty(0, np.int64)]
        self._unnamed = 0
        self.n_tokens = self.n_documents = 0

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, which must be sorted by document id in ascending order with nulls first."""
        self._unnamed += doc_ids.null_count
        self._doc_ids.append(doc_ids.fill_null(0).to_numpy().astype(np.int64))
        self._lengths.append(lengths)
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate([self._pending, token_ids])
        n_to_flush = len(token_ids) - len(token_ids) % self._block_ids
        self._stream.write(pack_ids(token_ids[:n_to_flush], self._bits))
        self._pending = token_ids[n_to_flush:]

    def finish(self) -> None:
        """Flush the last block and write the index and footer."""
        self._stream.write(pack_ids(self._pending, self._bits))
        data_end = self._stream.tell()
        block_offsets = np.arange(0, data_end, self._block_ids // 8 * self._bits)
        index = [
            block_offsets,
            [data_end],
            lengths_to_offsets(np.concatenate(self._lengths)),
            *self._doc_ids,
        ]
        self._stream.write(np.concatenate(index).astype("<i8").tobytes())
        counts = len(block_offsets), self.n_documents, self._unnamed
        self._stream.write(
            struct.pack(_FOOTER, _MAGIC, self._bits, self._block_ids, *counts)
        )


class TokenFile:
    """Random-access reader for an open token file. `starts` and `doc_ids` hold its document offsets and ids."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_BYTES
        footer = (
            file.read_at(_FOOTER_BYTES, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.startswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        _, self.bits, self._block_ids, n_blocks, n_documents, self._unnamed = (
            struct.unpack(_FOOTER, footer)
        )
        index_bytes = 8 * (n_blocks + 2 * n_documents + 2)
        index = np.frombuffer(
            file.read_at(index_bytes, footer_offset - index_bytes), "<i8"
        )
        self._file = file
        self._blocks, self.starts, doc_ids = np.split(
            index, [n_blocks + 1, n_blocks + n_documents + 2]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) < self._unnamed)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `stop`), reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}.")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        data = self._file.read_at(
            self._blocks[stop_block] - self._blocks[start_block],
            self._blocks[start_block],
        )
        base_offset = start_block * self._block_ids
        return unpack_ids(data, self.bits)[start - base_offset : stop - base_offset]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document matching `doc_id`."""
        doc_index = self._unnamed + np.searchsorted(
            self.doc_ids[self._unnamed :].to_numpy(), doc_id
        )
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index].as_py() != doc_id:
            raise KeyError(doc_id)
        return self.read(self.starts[doc_index], self.starts[doc_index + 1])
