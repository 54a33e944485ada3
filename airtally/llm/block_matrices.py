"""Multiply tall-and-skinny matrices as MLlib block matrices, with only a few blocks per task.

MLlib sends all blocks that contribute to one output block to the same task, and partitions on a square grid.
By default it would compute a tall matrix's scatter matrix in one task and its projection in very few. It also
collects block indices on the driver, so large matrices are multiplied in panels of bounded size.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, spark_partition_id, unwrap_udt
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StructType

from airtally.llm.common.arrays import list_array
from airtally.session import task_count
from airtally.sources.inputs import small_table
from airtally.sources.scratch import staged

BLOCK_BYTES = 2 << 20
BLOCKS_PER_PANEL = 1 << 16
_BLOCKS_PER_TASK = 16

_DENSE_MATRIX_TYPE = 1
_MATRIX_ARROW_TYPE = to_arrow_type(MatrixUDT())


class CentredRows:
    """A matrix of centred rows (`vector` minus `centre`), staged as indexed blocks in the shared folder.

    Each task packs its own partition and zero-pads the last block, which does not affect products.
    This avoids both a shuffle and a global row index. The remaining columns are stored with each
    block in `labels`.
    """

    def __init__(self, vectors: DataFrame, centre: np.ndarray):
        self.spark = vectors.sparkSession
        self.width = len(centre)
        self.height = height = max(1, BLOCK_BYTES // centre.nbytes)
        self._labels = vectors.drop("vector").schema

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_index, batch in enumerate(_rebatch(batches, height)):
                block = np.zeros((height, len(centre)))
                block[: len(batch)] = (
                    batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
                    - centre
                )
                labels = list_array(
                    batch.drop_columns("vector").to_struct_array(), [len(batch)]
                )
                yield pa.record_batch(
                    {
                        "place": [block_index],
                        "matrix": _to_arrow_matrix(block),
                        "labels": labels,
                    }
                )

        packed_df = vectors.mapInArrow(
            pack_blocks,
            _schema_with_matrix("place long").add("labels", ArrayType(self._labels)),
        )
        self._packed = staged(packed_df.withColumn("task", spark_partition_id()))
        self._blocks_per_task = sorted(self._packed.groupBy("task").count().collect())

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix `X.T @ X` of the centred rows."""
        total = np.zeros((self.width, self.width))
        for blocks, num_blocks in self._panels():
            matrix = _build_block_matrix(
                blocks, "block", "0", (self.height, self.width), (num_blocks, 1)
            )
            product = _multiply_in_parts(
                matrix.transpose(), matrix, self._tasks_for(num_blocks)
            )
            total += product.toLocalMatrix().toArray()
        return total

    def project(self, basis: np.ndarray, output_col: str) -> DataFrame:
        """Project each row onto `basis`, returning its label columns and the projection in `output_col`."""
        return reduce(
            DataFrame.union,
            (self._project(*panel, basis, output_col) for panel in self._panels()),
        )

    def _project(
        self, blocks: DataFrame, count: int, basis: np.ndarray, output_col: str
    ) -> DataFrame:
        # Assign blocks round-robin to several block columns, each multiplied by its own replica of the basis.
        # This makes the product wide enough for a grid with as many tasks as the basis has partitions.
        num_tasks = self._tasks_for(count)
        num_col_blocks = math.isqrt(num_tasks - 1) + 1

        def replicate_basis(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "matrix", pa.concat_arrays([_to_arrow_matrix(basis)] * len(batch))
                )

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                block for batch in batches for block in batch.to_struct_array()
            ):
                rows = _to_numpy_matrix(block["product"])[: len(block["labels"])]
                projections = list_array(
                    rows.ravel(), np.full(len(rows), rows.shape[1])
                )
                yield pa.RecordBatch.from_struct_array(
                    block["labels"].values
                ).append_column(output_col, projections)

        replicas = self.spark.range(0, num_col_blocks, 1, num_tasks).mapInArrow(
            replicate_basis, _schema_with_matrix("id long")
        )
        left = _build_block_matrix(
            blocks,
            "block",
            f"block % {num_col_blocks}",
            (self.height, self.width),
            (count, num_col_blocks),
        )
        product = left.multiply(
            _build_block_matrix(
                replicas, "id", "id", basis.shape, (num_col_blocks, num_col_blocks)
            )
        )
        labelled_df = _blocks_to_dataframe(product).join(
            blocks.select("block", "labels"), "block"
        )
        return labelled_df.mapInArrow(
            unpack_blocks,
            StructType([*self._labels]).add(output_col, ArrayType(DoubleType())),
        )

    def _panels(self) -> Iterator[tuple[DataFrame, int]]:
        """Yield (blocks, block count) for each panel of consecutive partitions, indexed from 0 in `block`."""
        offsets, panel_size = [], 0
        for partition_id, num_blocks in self._blocks_per_task:
            offsets.append((partition_id, panel_size))
            panel_size += num_blocks
            if (
                panel_size >= BLOCKS_PER_PANEL
                or partition_id == self._blocks_per_task[-1].task
            ):
                panel_df = self._packed.where(
                    col("task").between(offsets[0][0], partition_id)
                )
                panel_df = panel_df.join(
                    broadcast(small_table(self.spark, offsets, "task int, first long")),
                    "task",
                )
                yield panel_df.withColumn(
                    "block", col("first") + col("place")
                ), panel_size
                offsets, panel_size = [], 0

    def _tasks_for(self, num_blocks: int) -> int:
        return max(
            min(num_blocks, task_count(self.spark)),
            math.ceil(num_blocks / _BLOCKS_PER_TASK),
        )


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        aligned_length = len(batch) - len(batch) % size
        yield from (
            batch.slice(start, size) for start in range(0, aligned_length, size)
        )
        remainder = [batch[aligned_length:]] if aligned_length < len(batch) else []
    yield from remainder


def _schema_with_matrix(columns: str) -> StructType:
    return StructType.fromDDL(columns).add("matrix", MatrixUDT())


def _to_arrow_matrix(block: np.ndarray) -> pa.Array:
    shape = {"numRows": block.shape[0], "numCols": block.shape[1]}
    return pa.array(
        [
            {
                "type": _DENSE_MATRIX_TYPE,
                **shape,
                "values": block.ravel("F"),
                "isTransposed": False,
            }
        ],
        _MATRIX_ARROW_TYPE,
    )


def _to_numpy_matrix(matrix: pa.StructScalar) -> np.ndarray:
    shape = matrix["numRows"].as_py(), matrix["numCols"].as_py()
    order = "C" if matrix["isTransposed"].as_py() else "F"
    return matrix["values"].values.to_numpy().reshape(shape, order=order)


# PySpark's `BlockMatrix` exchanges blocks with the JVM as DataFrames but pickles every value, and its `multiply`
# lacks the `numMidDimSplits` argument that splits the inner dimension. These three helpers work around that.


def _build_block_matrix(
    blocks: DataFrame,
    row_expr: str,
    col_expr: str,
    block_shape: tuple[int, int],
    grid_shape: tuple[int, int],
) -> BlockMatrix:
    indexed_df = blocks.selectExpr(
        f"struct(bigint({row_expr}) AS row, bigint({col_expr}) AS column)", "matrix"
    )
    shape = [size * count for size, count in zip(block_shape, grid_shape)]
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", indexed_df, *block_shape, *shape),
        *block_shape,
    )


def _blocks_to_dataframe(matrix: BlockMatrix) -> DataFrame:
    blocks = callMLlibFunc("getMatrixBlocks", matrix._java_matrix_wrapper._java_model)
    return blocks.select(
        col("_1._1").cast("long").alias("block"), unwrap_udt("_2").alias("product")
    )


def _multiply_in_parts(
    left: BlockMatrix, right: BlockMatrix, parts: int
) -> BlockMatrix:
    product = left._java_matrix_wrapper.call(
        "multiply", right._java_matrix_wrapper._java_model, parts
    )
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)
