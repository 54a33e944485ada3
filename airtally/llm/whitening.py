"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Raw embeddings are concentrated along a few directions, which dominate cosine similarity. The rows are centred
and packed into a block matrix once. The driver only decomposes the d x d scatter matrix, where d is the
embedding dimension, and a second matrix multiplication projects the same blocks.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_overlap,
    avg,
    col,
    collect_list,
    desc,
    explode,
    expr,
    size,
    struct,
)

from airtally.llm.block_matrices import CentredRows
from airtally.llm.common.staging import stored
from airtally.sources.scratch import tidy_but_for_result

COMPONENTS = 32

_NOT_FINITE = "array(double('NaN'), double('inf'), double('-inf'))"


class WhiteningModel(NamedTuple):
    """Parameters fitted on `count` vectors: mean, unit-norm `axes` as columns, and per-axis and total variance."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix applied to centred rows."""
        return self.axes / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(
        self, embeddings: DataFrame, column: str = "embedding", keep: Sequence[str] = ()
    ) -> DataFrame:
        """Apply the fitted transform to new rows, such as search queries. Input handling matches `whiten`."""
        vectors = select_valid_vectors(embeddings, column, len(self.mean), keep)
        if not self.variances.size or vectors.isEmpty():
            return _with_empty_projection(vectors)
        return CentredRows(vectors, self.mean).project(self.matrix, "whitened")


class WhiteningResult(NamedTuple):
    """The output `rows` (`vec_id`, passthrough columns and `whitened`) and the fitted model, `fit`."""

    rows: DataFrame
    fit: WhiteningModel


def whiten(
    embeddings: DataFrame,
    components: int = COMPONENTS,
    column: str = "embedding",
    keep: Sequence[str] = (),
) -> WhiteningResult:
    """Fit on all valid vectors and project them onto at most `components` principal axes, by descending variance.

    Uses the population covariance (divisor n). Rows are centred before multiplication, so a large common offset
    causes no precision loss. Zero-variance axes cannot be scaled and are dropped; with a single row or identical
    rows, every `whitened` array is empty. Each axis is signed so that its largest-magnitude entry is positive.
    Axes with equal variance form an arbitrary orthogonal basis of their eigenspace, shared by all rows.

    Vectors are dropped if they are null or empty, contain a null or non-finite element, or do not have the most
    common dimension (ties go to the larger one). Every other row is used in the fit and produces one output row,
    including duplicates and rows with a null `vec_id`. Empty input produces no rows.

    Columns in `keep`, such as a label, are passed through to avoid a join on `vec_id`. They must not be named
    `vec_id`, `vector` or `whitened`. Other columns are ignored, regardless of name.
    """
    vectors, count, mean = _vectors_with_stats(embeddings, column, keep)
    model = WhiteningModel(0, mean, np.zeros((0, 0)), np.zeros(0), 0.0)

    @tidy_but_for_result
    def fit_and_project() -> DataFrame:
        nonlocal model
        centred = CentredRows(vectors, mean)
        cov_matrix = centred.scatter() / count
        model = WhiteningModel(
            count,
            mean,
            *_principal_axes(cov_matrix, mean, components),
            float(cov_matrix.trace()),
        )
        if not model.variances.size:
            return _with_empty_projection(vectors)
        return stored(centred.project(model.matrix, "whitened"))

    whitened = fit_and_project() if count else _with_empty_projection(vectors)
    return WhiteningResult(whitened, model)


def covariance(embeddings: DataFrame, column: str = "embedding") -> np.ndarray:
    """Compute the population covariance (divisor n) of the vectors that `whiten` would fit on.

    Each task computes the scatter matrix of its own partition, so no input rows are written or shuffled.
    This does not use block matrices, which makes it an independent check of the whitening output.
    """
    vectors, count, mean = _vectors_with_stats(embeddings, column)
    if not count:
        return np.zeros((0, 0))
    dim = len(mean)

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((dim, dim))
        for batch in batches:
            centred = batch["vector"].flatten().to_numpy().reshape(-1, dim) - mean
            scatter += centred.T @ centred
        yield pa.record_batch(
            {"place": np.arange(scatter.size), "product": scatter.ravel()}
        )

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_scatter, "place long, product double"
    )
    sums = (
        partial_sums.groupBy("place")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("place")
    )
    return sums["product"].to_numpy().reshape(dim, dim) / count


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of `whitened` and the identity matrix."""
    cov_matrix = covariance(whitened, "whitened")
    return float(np.abs(cov_matrix - np.eye(len(cov_matrix))).max(initial=0))


def select_valid_vectors(
    embeddings: DataFrame,
    column: str = "embedding",
    dim: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select `vec_id`, `keep` and `vector` (as doubles) for finite, non-empty vectors, of size `dim` if given."""
    if conflicts := {"vec_id", "vector", "whitened"}.intersection(
        name.lower() for name in keep
    ):
        raise ValueError(f"Rename {sorted(conflicts)} in order to keep them.")
    # The explode blocks predicate pushdown, which would recompute the vector for each filter condition.
    vector = explode(array(col(column).cast("array<double>"))).alias("vector")
    vectors = embeddings.select(col("vec_id").cast("long"), *keep, vector)
    has_valid_dim = size("vector") > 0 if dim is None else size("vector") == max(dim, 1)
    # A null element makes `arrays_overlap` return null instead of false, so those rows are dropped too.
    return vectors.filter(has_valid_dim & ~arrays_overlap("vector", expr(_NOT_FINITE)))


def _vectors_with_stats(
    embeddings: DataFrame, column: str, keep: Sequence[str] = ()
) -> tuple[DataFrame, int, np.ndarray]:
    """Return the valid vectors of the most common dimension, with their count and mean."""
    elements = select_valid_vectors(embeddings, column).selectExpr(
        "size(vector) AS length", "posexplode(vector)"
    )
    stats_by_position = elements.groupBy("length", "pos").agg(
        F.count("*").alias("rows"), avg("col").alias("mean")
    )
    means = array_sort(collect_list(struct("pos", "mean")))["mean"]
    stats_by_dim = stats_by_position.groupBy("length", "rows").agg(means)
    dim, count, mean = stats_by_dim.orderBy(desc("rows"), desc("length")).first() or (
        0,
        0,
        [],
    )
    return select_valid_vectors(embeddings, column, dim, keep), count, np.array(mean)


def _principal_axes(
    cov_matrix: np.ndarray, mean: np.ndarray, max_components: int
) -> tuple[np.ndarray, np.ndarray]:
    variances, axes = np.linalg.eigh(cov_matrix)
    # Treat variances within the rounding error of the eigendecomposition and the mean as zero.
    tolerance = len(mean) * np.finfo(float).eps
    noise_floor = tolerance * variances[-1] + tolerance**2 * (mean @ mean)
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:max_components]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(mean))])
    return (axes * signs)[:, top_indices], variances[top_indices]


def _with_empty_projection(vectors: DataFrame) -> DataFrame:
    return vectors.drop("vector").withColumn("whitened", array().cast("array<double>"))
