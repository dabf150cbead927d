"""Row numbers, running totals and lag/lead values without moving a large table or group into one task.

Rows are range-partitioned into slices of similar size. Each slice is processed independently, and small
per-slice aggregates carry state across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.sql import long_array
from leadloom.runtime import fits_one_task, materialize


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers as column ``name``, starting at ``first``. ``order_by`` must have no ties.

    The result is also globally sorted in that order.
    """
    if fits_one_task(rows):
        row_number = F.row_number().over(
            Window.partitionBy("_slice").orderBy(*order_by)
        ).cast("long") + (first - 1)
        return (
            rows.coalesce(1)
            .withColumn("_slice", F.spark_partition_id())
            .withColumn(name, row_number)
            .drop("_slice")
        )
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = sorted_df.selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _serial",
    )
    sliced = materialize(tagged)
    offsets, start = [], first
    for slice_id, min_serial, size in sorted(
        sliced.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    ):
        offsets += [start - min_serial] * (slice_id + 1 - len(offsets))
        start += size
    return sliced.selectExpr(
        "* EXCEPT (_slice, _serial)",
        f"_serial + get({long_array(offsets)}, _slice) AS {name}",
    )


def sliced_window(
    rows: DataFrame,
    group_by: str,
    order_by: Sequence[str],
    *,
    totals: dict[str, str] | None = None,
    previous: dict[str, str] | None = None,
    following: dict[str, str] | None = None,
) -> DataFrame:
    """Compute window functions over groups of any size.

    ``group_by`` must be non-null and ``order_by`` must have no ties within a group. Each dict maps output column
    names to SQL expressions. ``totals`` are running sums up to and including the current row. ``previous`` and
    ``following`` are the nearest non-null value strictly before or after the row in its group.
    """
    # Per output column: SQL for the slice-local value, the slice aggregate, the carry-over and the final value.
    column_exprs: dict[str, tuple[str, str, str, str]] = {}
    for name, value in (totals or {}).items():
        column_exprs[name] = (
            f"sum({value}) OVER (PARTITION BY {group_by}, _slice ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)",
            f"sum({value})",
            f"sum({name}) {_preceding_window_sql(group_by, ['_slice'], 'ASC')}",
            f"{name} + coalesce(_carried_{name}, 0)",
        )
    for values, direction, agg_func in (
        (previous, "ASC", "max"),
        (following, "DESC", "min"),
    ):
        for name, value in (values or {}).items():
            column_exprs[name] = (
                f"last({value}) IGNORE NULLS {_preceding_window_sql(f'{group_by}, _slice', order_by, direction)}",
                f"{agg_func}(if({value} IS NULL, NULL, struct({', '.join(order_by)}, {value} AS _value)))._value",
                f"last({name}) IGNORE NULLS {_preceding_window_sql(group_by, ['_slice'], direction)}",
                f"coalesce({name}, _carried_{name})",
            )
    local_exprs, agg_exprs, carry_exprs, final_exprs = (
        [f"{exprs[i]} AS {prefix}{name}" for name, exprs in column_exprs.items()]
        for i, prefix in enumerate(("", "", "_carried_", ""))
    )

    sliced = materialize(
        rows.repartitionByRange(group_by, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    # Only groups that span a partition boundary need a carry-over, so there are at most two rows per slice.
    carry_overs = (
        sliced.groupBy(group_by, "_slice")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            group_by,
            "_slice",
            f"count(*) OVER (PARTITION BY {group_by}) AS _slices",
            *carry_exprs,
        )
        .filter("_slices > 1")
    )
    joined = sliced.selectExpr("*", *local_exprs).join(
        F.broadcast(carry_overs), [group_by, "_slice"], "left"
    )
    return joined.selectExpr(*rows.columns, *final_exprs)


def top_n_per_group(
    rows: DataFrame, group_by: str, order_by: str, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per group. ``group_by`` and ``order_by`` are comma-separated SQL expressions.

    Spark applies the limit map-side first, so a large group is never shuffled in full to one task.
    """
    ranked = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {group_by} ORDER BY {order_by}) AS _place",
    )
    return ranked.filter(f"_place <= {int(n)}").drop("_place")


def _preceding_window_sql(
    partition_by: str, order_by: Sequence[str], direction: str
) -> str:
    ordering = ", ".join(f"{column} {direction}" for column in order_by)
    return f"OVER (PARTITION BY {partition_by} ORDER BY {ordering} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
