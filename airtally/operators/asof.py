"""As-of joins: match each left row to the preceding, following or nearest right row in time."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, lit, struct, when

from airtally.functions.times import interval_literal
from airtally.operators.series import Series

_SIDE = "_side"
_RIGHT_ROW = "_right_row"


@dataclass(frozen=True)
class Timeline:
    """As-of joins between two tables, implemented as a union and a single sort instead of a range join.

    Right rows sort first on equal timestamps. Every join keeps all left rows and adds the matching
    right row as a struct, which is null if there is no match.
    """

    left: DataFrame
    right: DataFrame
    series: Series

    @classmethod
    def of(
        cls,
        left: DataFrame,
        right: DataFrame,
        join_keys: Sequence[str],
        order_cols: Sequence[str],
    ) -> "Timeline":
        """Match rows on equal, non-null `join_keys`. `order_cols` is the time column, then tie-breakers."""
        time_col, *tie_breakers = order_cols
        payload = struct(*(name for name in right.columns if name not in join_keys))
        right = right.select(
            *join_keys, *order_cols, lit(0).alias(_SIDE), payload.alias(_RIGHT_ROW)
        )
        right = right.dropna(subset=[*join_keys, time_col])
        left = left.withColumn(_SIDE, lit(1))
        sort_cols = [*join_keys, time_col, _SIDE, *tie_breakers]
        union_df = left.select(*sort_cols).unionByName(right.select(*sort_cols))
        return cls(
            left,
            right,
            Series.of(union_df, join_keys, [time_col, _SIDE, *tie_breakers]),
        )

    def with_history(self, lookback_rows: int, *keys: str) -> tuple["Timeline", Series]:
        """Pad the left rows so that lags per `keys` can be computed after the join without another shuffle.

        Compute the lags over the window of the returned series, then `unpad` the result.
        """
        series = self.series.within(*keys)
        return replace(self, left=series.pad(self.left, before=lookback_rows)), series

    def latest(self, output_col: str) -> DataFrame:
        """Add the last right row at or before each left row's timestamp."""
        return self._joined({output_col: self._preceding()}, after=0)

    def following(self, output_col: str) -> DataFrame:
        """Add the first right row strictly after each left row's timestamp."""
        return self._joined({output_col: self._following()}, before=0)

    def nearest(self, output_col: str, tolerance: timedelta | None = None) -> DataFrame:
        """Add the closer of the `latest` and `following` matches, preferring the earlier one on a tie."""
        time_col = self.series.order[0]
        left_time = col(time_col)
        before = col("_before")
        after = col("_after")
        after_is_nearer = before.isNull() | (
            after[time_col] - left_time < left_time - before[time_col]
        )
        match = when(after_is_nearer, after).otherwise(before)
        if tolerance is not None:
            match = when(
                F.abs(match[time_col] - left_time) <= interval_literal(tolerance), match
            )
        joined_df = self._joined(
            {"_before": self._preceding(), "_after": self._following()}
        )
        return joined_df.withColumn(output_col, match).drop("_before", "_after")

    def _preceding(self) -> Column:
        running_window = self.series.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last(_RIGHT_ROW, ignorenulls=True).over(running_window)

    def _following(self) -> Column:
        # `first` over a frame that ends at unboundedFollowing would take quadratic time.
        return expr(f"lead({_RIGHT_ROW}) IGNORE NULLS").over(self.series.window)

    def _joined(
        self, columns: dict[str, Column], before: int = 1, after: int = 1
    ) -> DataFrame:
        left = self.series.locate(self.left)
        right = self.series.pad(self.right, before, after, empty_slices=True)
        union_df = self.series.dealt(
            left.unionByName(right, allowMissingColumns=True)
        ).withColumns(columns)
        return union_df.filter(col(_SIDE) == 1).select(*left.columns, *columns)
