"""Global row numbers, ranks, running sums and quantiles without a single-partition window.

Rows are range-partitioned, sorted and checkpointed, so the partitions stay fixed even if an executor
is lost later. Each partition is then processed independently, offset by the totals of the preceding
partitions. Only those totals, one row per partition, are collected to the driver.
"""

from collections.abc import Iterator, Mapping, Sequence
from decimal import Context, Decimal
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeledger.functions.numbers import TOTAL_TYPE
from plumeledger.operators.lookup import lookup_join
from plumeledger.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_INDEX_MASK = 2**33 - 1


def number_rows(
    df: DataFrame, order_by: SortOrder, output_column: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first`` as ``output_column``. ``order_by`` must have no ties."""
    partitioned = _range_partition_and_sort(df, order_by)
    partition_sizes = _collect_partition_totals(partitioned, F.count("*"))
    offset = _lookup_by_partition(
        list(accumulate(partition_sizes, initial=first)), "bigint"
    )
    return partitioned.select(
        *df.columns, (offset + F.col("_index")).alias(output_column)
    )


def number_rows_within_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, output_column: str
) -> DataFrame:
    """Add 1-based row numbers within each group as ``output_column``. A large group can span multiple tasks.

    The result is sorted by group and row number, so it can be written without another sort.
    """
    partitioned = _range_partition_and_sort(
        df.withColumn("_group", F.to_json(F.struct(*group_by))), [*group_by, *order_by]
    )
    group_stats = partitioned.groupBy("_slice", "_group").agg(
        F.max("_index").alias("end"), F.count("*").alias("size")
    )
    # For each partition, the last group of the preceding partitions and its row count in those partitions.
    carryover = [(None, 0)]
    for last_group, size in _collect_partition_totals(
        group_stats, F.max_by(F.struct("_group", "size"), "end"), empty=(None, 0)
    ):
        current_group, offset = carryover[-1]
        carryover.append(
            (current_group, offset + size)
            if last_group in (None, current_group)
            else (last_group, size)
        )

    def assign_row_numbers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_group, offset = None, 0
        for batch in batches:
            if batch["_index"][0].as_py() == 0:
                current_group, offset = carryover[batch["_slice"][0].as_py()]
            groups = batch["_group"].to_numpy(zero_copy_only=False)
            indices = np.arange(batch.num_rows)
            is_group_start = groups != np.insert(groups[:-1], 0, current_group)
            row_numbers = (
                indices
                + 1
                - np.maximum.accumulate(np.where(is_group_start, indices, -offset))
            )
            current_group = groups[-1]
            offset = row_numbers[-1]
            yield batch.drop_columns(["_group", "_slice", "_index"]).append_column(
                output_column, pa.array(row_numbers)
            )

    return partitioned.mapInArrow(
        assign_row_numbers,
        df.withColumn(output_column, F.lit(None).cast("bigint")).schema,
    )


def rank_descending(
    df: DataFrame, value_column: str, unique_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add the descending rank of ``value_column`` as ``output_column``: 1 plus the number of rows with a greater value.

    Null values get a null rank. ``unique_by`` uniquely identifies a row, so a long run of ties can span partitions.
    """
    numbered = _with_group_span(
        number_rows(df, [F.desc_nulls_last(value_column), *unique_by], "_position"),
        [value_column],
    )
    return numbered.select(
        *df.columns,
        F.when(F.col(value_column).isNotNull(), F.col("_first")).alias(output_column),
    )


def running_sum(df: DataFrame, order_by: SortOrder, value_column: str) -> DataFrame:
    """Add a 1-based ``position`` and the exact ``running_sum`` and ``grand_total`` of a non-null ``value_column``."""
    partitioned = _range_partition_and_sort(df, order_by)
    totals = _collect_partition_totals(
        partitioned, F.struct(F.count("*"), F.sum(value_column)), empty=(0, 0)
    )
    row_offsets = list(accumulate((size for size, _ in totals), initial=1))
    sum_offsets = list(
        accumulate(
            (Decimal(subtotal) for _, subtotal in totals),
            Context(prec=38).add,
            initial=Decimal(0),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        *df.columns,
        (_lookup_by_partition(row_offsets, "bigint") + F.col("_index")).alias(
            "position"
        ),
        (
            _lookup_by_partition(sum_offsets, TOTAL_TYPE)
            + F.sum(value_column).over(running_window)
        )
        .cast(TOTAL_TYPE)
        .alias("running_sum"),
        F.lit(sum_offsets[-1]).cast(TOTAL_TYPE).alias("grand_total"),
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    unique_by: Sequence[str],
    quantiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute linearly interpolated ``{name: p}`` quantiles of a non-null ``value_column``, plus ``aggregates``, per group.

    Spark's ``percentile`` holds a whole group in one task's memory. This instead numbers the rows in
    each group and interpolates between the two rows around index ``p * (n - 1)``.
    """
    numbered = _with_group_span(
        number_rows(df, [*group_by, value_column, *unique_by], "_position"), group_by
    )
    index = F.col("_position") - F.col("_first")

    def quantile(p: float) -> Column:
        target_index = (F.col("_size") - 1) * Decimal(str(p))
        lower = F.max(F.when(index == F.floor(target_index), F.col(value_column)))
        upper = F.max(F.when(index == F.ceil(target_index), F.col(value_column)))
        return (lower + (upper - lower) * F.max(target_index % 1)).cast("double")

    return numbered.groupBy(*group_by).agg(
        *[quantile(p).alias(name) for name, p in quantiles.items()], *aggregates
    )


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_index": F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK),
    }
    return checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(position_columns)
    )


def _collect_partition_totals(
    partitioned: DataFrame, aggregate: Column, empty: object = 0
) -> list:
    totals = dict(partitioned.groupBy("_slice").agg(aggregate).collect())
    return [
        totals.get(partition_id, empty)
        for partition_id in range(max(totals, default=-1) + 1)
    ]


def _lookup_by_partition(values: Sequence[int | Decimal], sql_type: str) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{sql_type}>")[
        F.col("_slice")
    ]


def _with_group_span(numbered: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add each group's ``_first`` position and ``_size``. Wrapping the join key in a struct makes the join null-safe."""
    keyed = numbered.withColumn("_group", F.struct(*group_by))
    spans = keyed.groupBy("_group").agg(
        F.min("_position").alias("_first"), F.count("*").alias("_size")
    )
    return lookup_join(keyed, spans, "_group")
