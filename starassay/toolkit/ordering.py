"""Skew-tolerant ``row_number``, ``lag`` and ``lead`` for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.functions.columns import named_exprs
from starassay.toolkit.scratch import materialize


@dataclass(frozen=True)
class RangePartitionedWindow:
    """The equivalent of ``PARTITION BY keys ORDER BY order`` that splits skewed groups.

    ``sliced`` distributes rows evenly across range partitions (slices). The other methods take its
    output, or a subset of it, evaluate a window within each slice and adjust the result with
    values carried over from preceding slices. ``order`` must not have ties within a group.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` and add a ``_slice`` ID, materializing to keep the IDs stable."""
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        return materialize(
            partitioned_df.selectExpr("*", "spark_partition_id() AS _slice")
        )

    def with_position(self, sliced_df: DataFrame, alias: str) -> DataFrame:
        """Add the 1-based row number within each group."""
        return self._patched(
            sliced_df,
            summary="count(*)",
            carried=f"nullif(sum(_summary) OVER ({self._slices('ASC')}) - _summary, 0)",
            result=f"row_number() OVER ({self._rows('ASC')}) + coalesce(_carried, 0) AS {alias}",
        )

    def with_previous(self, sliced_df: DataFrame, column: str, alias: str) -> DataFrame:
        """Add the previous row's value (``lag``) of a non-null column."""
        return self._with_neighbour(sliced_df, column, alias, "ASC", "max_by")

    def with_next(self, sliced_df: DataFrame, column: str, alias: str) -> DataFrame:
        """Add the next row's value (``lead``) of a non-null column."""
        return self._with_neighbour(sliced_df, column, alias, "DESC", "min_by")

    def _with_neighbour(
        self,
        sliced_df: DataFrame,
        column: str,
        alias: str,
        direction: str,
        boundary_agg: str,
    ) -> DataFrame:
        return self._patched(
            sliced_df,
            summary=f"{boundary_agg}({column}, struct({', '.join(self.order)}))",
            carried=f"lag(_summary) OVER ({self._slices(direction)})",
            result=f"coalesce(lag({column}) OVER ({self._rows(direction)}), _carried) AS {alias}",
        )

    def _patched(
        self, sliced_df: DataFrame, summary: str, carried: str, result: str
    ) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        carryover_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(*named_exprs(_summary=summary))
            .selectExpr(*slice_keys, f"{carried} AS _carried")
            .where("_carried IS NOT NULL")
        )
        # Safe to broadcast: only a slice's first group can start in an earlier slice, so there is
        # at most one row per slice.
        joined_df = sliced_df.join(F.broadcast(carryover_df), slice_keys, "left")
        return joined_df.selectExpr("* EXCEPT (_carried)", result)

    def _slices(self, direction: str) -> str:
        return f"PARTITION BY {', '.join(self.keys)} ORDER BY _slice {direction}"

    def _rows(self, direction: str) -> str:
        order_by = ", ".join(f"{column} {direction}" for column in self.order)
        return f"PARTITION BY {', '.join(self.keys)}, _slice ORDER BY {order_by}"
