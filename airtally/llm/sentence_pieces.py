"""N-best SentencePiece encoding and decoding of whole documents, e.g. for subword regularisation.

Every path through a document's lattice crosses the boundaries that no piece can span, so the document
splits into short units whose Viterbi results are cached. The n best paths can differ from the best one
only in the n - 1 units with the smallest margin to their second-best path, so A* searches only those.
"""

from array import array
from collections.abc import Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from airtally.llm.common import arrays
from airtally.llm.common.columns import text_or_empty
from airtally.llm.common.workers import WorkerSingleton, WordCache
from airtally.llm.piece_lattice import BatchViterbi, Piece, PieceLattice

COST_PER_NAT = 1 << 16
# Maximum unit length (in characters) and batch size for the vectorised forward pass.
_SHORT_UNIT_LENGTH = 64
_BATCH_SIZE = 8192
# SentencePiece's space marker, unknown-piece text and unknown-piece penalty (in nats).
_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10
_NORMALISATION_PROBE = " A  ﬁ\té\n① "
_SEGMENTATION_SCHEMA = "doc_id long, segmentations array<array<int>>, scores array<double>, round_trip boolean"


def encode_pieces(documents: DataFrame, model_file: str, n_best: int = 1) -> DataFrame:
    """Return `doc_id`, `segmentations`, `scores` and `round_trip` for every input row, including duplicates.

    `segmentations` holds the piece ids of up to `n_best` most likely paths, `scores` holds their
    log-probabilities, and `round_trip` is true if they all decode to the exact input text. Ties are
    ordered deterministically. Unigram model scores are used directly. BPE models store merge ranks
    instead, which are converted to probabilities using Zipf's law, so the best path may differ from
    the standard merge-based encoding.

    Null or empty text yields one empty segmentation, long texts are not truncated, and null ids are
    preserved. Other columns are ignored, and empty input yields empty output. No shuffle is needed.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive.")
    model = _shared_model(documents.sparkSession, model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches, arrays.CHUNK_BYTES // n_best):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **model.get().encode(chunk["text"], n_best)}
            )

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode, _SEGMENTATION_SCHEMA)


def decode_pieces(df: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Add or replace `text` by decoding the piece ids in `ids_col`, preserving all rows and other columns.

    A null list decodes to null and an empty list to an empty string. Control pieces are dropped, null
    or out-of-vocabulary ids are treated as unknown, and invalid UTF-8 is replaced with U+FFFD.
    """
    model = _shared_model(df.sparkSession, model_file)

    def decode(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        decoded = model.get().decode(
            id_lists.flatten().fill_null(-1).to_numpy(), lengths
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    return df.withColumn(
        "text", make_valid_utf8(arrow_udf(decode, "binary")(ids_col).cast("string"))
    )


def _shared_model(spark: SparkSession, model_file: str) -> WorkerSingleton:
    return WorkerSingleton(spark, partial(PieceModel, Path(model_file).read_bytes()))


class PieceModel:
    """Batch encoder and decoder for a SentencePiece vocabulary. `costs` holds each id's negative score."""

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        texts = {
            i: processor.id_to_piece(i).replace(_SPACE_MARK, " ") for i in normal_ids
        }
        self._byte_ids = {
            int(processor.id_to_piece(i)[1:-1], 16): i
            for i in ids
            if processor.is_byte(i)
        }

        surfaces = {
            i: text.encode()
            for i, text in (texts | {processor.unk_id(): _UNKNOWN_TEXT}).items()
        }
        surfaces |= {i: bytes([value]) for value, i in self._byte_ids.items()}
        self._surfaces = pa.array([surfaces.get(i, b"") for i in ids])
        self._prefix = (
            processor.normalize("a").replace(_SPACE_MARK, " ").removesuffix("a")
        )
        self._rewrites = (
            self._normalise(_NORMALISATION_PROBE) != self._prefix + _NORMALISATION_PROBE
        )

        # A unit boundary may fall between two bytes unless they are in one character or adjacent in a piece.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for i in normal_ids:
            self._separable[list(surfaces[i][:-1]), list(surfaces[i][1:])] = False

        nats = _surprisals(np.array([processor.get_score(i) for i in normal_ids]))
        self.costs = np.full(
            len(ids), round((nats.max() + _UNKNOWN_PENALTY) * COST_PER_NAT)
        )
        self.costs[normal_ids] = np.rint(nats * COST_PER_NAT)
        pieces = {text: (int(self.costs[i]), (i,)) for i, text in texts.items()}
        self._lattice = PieceLattice(pieces, self._fallback)
        self._viterbi = BatchViterbi(pieces)
        self._cache = WordCache(self._best_paths, max_bytes=16 << 20)

    def encode(self, texts: pa.Array, n_best: int) -> dict[str, pa.Array]:
        """Encode non-null texts into the `segmentations`, `scores` and `round_trip` columns."""
        vocabulary, unit_ids, unit_offsets = self._units(texts)
        cached, offsets = self._cache.look_up(vocabulary)
        margins = cached[offsets[:-1]].astype(np.int64)
        lengths = np.diff(offsets) - 1
        best_ids = cached[
            arrays.concat_ranges(offsets[unit_ids] + 1, lengths[unit_ids])
        ]
        path_offsets = arrays.lengths_to_offsets(lengths[unit_ids])
        sort_keys = margins[unit_ids] << 32 | np.arange(len(unit_ids))

        paths, path_counts = [], []
        for first, end in zip(unit_offsets[:-1].tolist(), unit_offsets[1:].tolist()):
            candidates = np.sort(
                np.sort(sort_keys[first:end])[: n_best - 1] & 0xFFFFFFFF
            )
            fixed_spans = path_offsets[
                [first, *np.add.outer(candidates, [0, 1]).ravel(), end]
            ].reshape(-1, 2)
            fixed_segments = [
                best_ids[start:stop] for start, stop in fixed_spans.tolist()
            ]
            top_paths = self._lattice.n_best(
                [vocabulary[unit_id].as_py() for unit_id in unit_ids[candidates]],
                n_best,
            )
            for path in top_paths:
                segments = [
                    segment for pair in zip(fixed_segments, path) for segment in pair
                ]
                paths.append(
                    np.concatenate([*segments, fixed_segments[-1]], dtype=np.int32)
                )
            path_counts.append(len(top_paths))
        return self._describe(texts, paths, np.array(path_counts))

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode concatenated id sequences of the given `lengths` into one byte string each."""
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        data, offsets = arrays.string_bytes(self._surfaces.take(ids))
        text_offsets = offsets[arrays.lengths_to_offsets(lengths)]
        decoded = arrays.binary_array(data, text_offsets)
        starts_with_unknown = np.isin(
            text_offsets[:-1], offsets[:-1][ids == self._processor.unk_id()]
        )
        has_prefix = pc.and_not(
            pc.starts_with(decoded, self._prefix), starts_with_unknown
        )
        return pc.if_else(
            has_prefix,
            pc.binary_replace_slice(decoded, 0, len(self._prefix), ""),
            decoded,
        )

    def _units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into dictionary-encoded units and return the dictionary, indices and per-text offsets."""
        if self._rewrites:
            normalised = [self._normalise(text) for text in texts.to_pylist()]
        else:
            normalised = [text and self._prefix + text for text in texts.to_pylist()]
        data, text_offsets = arrays.string_bytes(pa.array(normalised))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        units = (
            arrays.binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        )
        return (
            units.dictionary,
            units.indices.to_numpy().astype(np.int64),
            boundaries.searchsorted(text_offsets),
        )

    def _describe(
        self, texts: pa.Array, paths: list[np.ndarray], counts: np.ndarray
    ) -> dict[str, pa.Array]:
        ids = np.concatenate(paths)
        lengths = np.array([len(path) for path in paths])
        scores = (
            np.array([-self.costs.take(path).sum() for path in paths]) / COST_PER_NAT
        )
        originals = texts.cast(pa.binary()).take(
            np.repeat(np.arange(len(texts)), counts)
        )
        is_lossless = np.asarray(pc.equal(self.decode(ids, lengths), originals))
        return {
            "segmentations": arrays.list_array(arrays.list_array(ids, lengths), counts),
            "scores": arrays.list_array(scores, counts),
            "round_trip": pa.array(
                arrays.segment_sums(is_lossless, arrays.lengths_to_offsets(counts))
                == counts
            ),
        }

    def _normalise(self, text: str) -> str:
        return self._processor.normalize(text).replace(_SPACE_MARK, " ")

    def _best_paths(self, units: list[str]) -> list[bytes]:
        """Return each unit's margin followed by its best-path ids, packed as bytes."""
        all_chars_known = self._viterbi.characters.issuperset
        paths = {}
        for batch in batched(
            (
                unit
                for unit in units
                if len(unit) <= _SHORT_UNIT_LENGTH and all_chars_known(unit)
            ),
            _BATCH_SIZE,
        ):
            margins, ids, offsets = self._viterbi.best(batch)
            packed = arrays.binary_array(
                np.insert(ids, offsets[:-1], margins), offsets + range(len(offsets))
            )
            paths.update(zip(batch, packed.to_numpy(zero_copy_only=False)))
        return [paths.get(unit) or self._best_path(unit) for unit in units]

    def _best_path(self, unit: str) -> bytes:
        margin, ids = self._lattice.best(unit)
        return array("i", [margin, *ids]).tobytes()

    def _fallback(self, character: str) -> Piece:
        if self._byte_ids:
            ids = tuple(self._byte_ids[value] for value in character.encode())
        else:
            ids = (self._processor.unk_id(),)
        return int(self.costs[ids[0]]) * len(ids), ids


def _surprisals(scores: np.ndarray) -> np.ndarray:
    """Convert piece scores to negative log-probabilities. All-integer scores are treated as merge ranks."""
    if (scores != np.rint(scores)).any():
        return -scores
    ranks = np.arange(1, len(scores) + 1)
    return np.log(ranks * (1 / ranks).sum())
