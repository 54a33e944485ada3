"""Compact, lossless serialization of training examples.

Raw measurements compress well and scaled values do not, so examples are scaled only when they are unpacked.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, expr

from airtally.features.changes import (
    FEATURES,
    LABEL,
    LAG_OFFSETS,
    NULL_IF_DERIVABLE_EXPRS,
)

_COLUMNS = (*FEATURES, LABEL)
_CODEC = "zstd"
_SIZE_BYTES = 8


def example() -> Column:
    """Build an array of the features and label. Relative changes are null if exactly derivable from the rest."""
    return array(*(expr(NULL_IF_DERIVABLE_EXPRS.get(name, name)) for name in _COLUMNS))


def pack(ids: np.ndarray, values: np.ndarray) -> bytes:
    """Sort the concatenated `example` arrays in `values` by `ids` and compress them in column-major order."""
    raw_bytes = values.reshape(-1, len(_COLUMNS))[
        np.argsort(ids, kind="stable")
    ].T.tobytes()
    return len(raw_bytes).to_bytes(_SIZE_BYTES) + pa.compress(
        raw_bytes, _CODEC, asbytes=True
    )


def size(packed: bytes) -> int:
    """Return the uncompressed size of the examples in bytes."""
    return int.from_bytes(packed[:_SIZE_BYTES])


def unpack(packed: bytes, scaling: np.ndarray) -> np.ndarray:
    """Decompress into rows of scaled features and a label. `scaling` holds all feature means, then all scales."""
    raw_bytes = pa.decompress(packed[_SIZE_BYTES:], size(packed), _CODEC)
    examples = np.frombuffer(raw_bytes).reshape(len(_COLUMNS), -1).T.copy()
    columns = dict(zip(_COLUMNS, examples.T))
    for name in LAG_OFFSETS:
        change = columns[name]
        relative_change = columns[f"{name}_rel"]
        np.divide(
            change,
            columns["co2_value"] - change,
            out=relative_change,
            where=np.isnan(relative_change),
        )
    mean, scale = scaling.reshape(2, -1)
    examples[:, :-1] = (examples[:, :-1] - mean) / scale
    return examples
