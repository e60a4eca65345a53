"""Order-dependent operators that stay parallel when group sizes are heavily skewed.

A plain window sorts each group in a single task, so it is used only for groups whose row count is known to be small.
Larger groups are range-partitioned into blocks of consecutive rows. Windows then run within each block, and cross-block
state (running totals, neighbouring values) comes from one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callsift.workspace import materialize, materialize_with_count

MAX_ROWS_PER_WINDOW = 10_000


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, using partial aggregation. Unlike `dropDuplicates`, it is deterministic."""
    return _keep_one(rows, keys, order_by, "min_by")


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group."""
    return _keep_one(rows, keys, order_by, "max_by")


def _keep_one(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    # One aggregate per column lets Spark prune the unused ones. Rows that tie on `order_by` must be exact duplicates.
    sort_key = f"struct({', '.join(order_by)})"
    agg_exprs = (
        F.expr(f"{agg_func}(`{name}`, {sort_key}) AS `{name}`")
        for name in rows.columns
        if name not in keys
    )
    # Group by a hash first: sort-based aggregation is fast only if the keys' leading bytes differ, and URLs share theirs.
    return (
        rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*agg_exprs)
        .drop("_hash")
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return the first `count` rows of each group, numbered. Spark applies the limit per task before the shuffle."""
    ranked = rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(name) <= count)


@dataclass(frozen=True)
class WindowScan:
    """A specification of order-dependent columns to compute within each group, keyed by output name.

    `running_sums` include the current row. `previous` and `following` give the nearest non-null value among the rows
    before or after it.
    """

    running_sums: Mapping[str, Column] = field(default_factory=dict)
    previous: Mapping[str, Column] = field(default_factory=dict)
    following: Mapping[str, Column] = field(default_factory=dict)

    def over(self, window: WindowSpec, order_by: Sequence[str]) -> dict[str, Column]:
        """Return the columns as plain window expressions."""
        running_window = window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        columns = {
            name: F.sum(value).over(running_window)
            for name, value in self.running_sums.items()
        }
        # Look ahead by reversing the sort order; an unbounded following frame would take quadratic time.
        for values, direction in ((self.previous, F.asc), (self.following, F.desc)):
            for name, value in values.items():
                preceding_window = window.orderBy(
                    *map(direction, order_by)
                ).rowsBetween(Window.unboundedPreceding, -1)
                columns[name] = F.last(value, ignorenulls=True).over(preceding_window)
        return columns


def apply_window_scans(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *scans: WindowScan,
    few_groups: bool = False,
) -> DataFrame:
    """Add each scan's columns; a scan may reference those of earlier scans. `order_by` must be unique within a group.

    With `few_groups`, skip counting and treat every group as large.
    """
    if few_groups:
        return _scan_in_blocks(rows, keys, order_by, scans)

    def apply_plain_windows(df: DataFrame) -> DataFrame:
        for scan in scans:
            df = df.withColumns(scan.over(Window.partitionBy(*keys), order_by))
        return df

    rows, n_rows = materialize_with_count(rows)
    if n_rows <= MAX_ROWS_PER_WINDOW:
        return apply_plain_windows(rows)
    # Groups are counted by key hash. A collision only sends a small group down the slower, block-based path.
    hashed = rows.withColumn("_group", F.xxhash64(*keys))
    large_groups, n_large = materialize_with_count(
        hashed.groupBy("_group").count().where(F.col("count") > MAX_ROWS_PER_WINDOW)
    )
    if not n_large:
        return apply_plain_windows(rows)
    small_group_rows, large_group_rows = (
        hashed.join(large_groups, "_group", how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return apply_plain_windows(small_group_rows).unionByName(
        _scan_in_blocks(large_group_rows, keys, order_by, scans)
    )


def _scan_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Sequence[WindowScan],
) -> DataFrame:
    # Joins compare the null fields of a struct as equal, so null keys form groups too.
    block_key = F.struct(*keys, F.spark_partition_id().alias("_place"))
    # The range partitioner samples, so materialize the result: all readers must see the same boundaries, even on retry.
    rows = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn("_block", block_key)
    )
    group_window = Window.partitionBy(F.col("_block").withField("_place", F.lit(0)))

    def sort_key_if_not_null(value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct(*order_by))

    for scan in scans:
        block_summaries = rows.groupBy("_block").agg(
            *(F.sum(value).alias(name) for name, value in scan.running_sums.items()),
            *(
                F.max_by(value, sort_key_if_not_null(value)).alias(name)
                for name, value in scan.previous.items()
            ),
            *(
                F.min_by(value, sort_key_if_not_null(value)).alias(name)
                for name, value in scan.following.items()
            ),
        )
        summary_scan = WindowScan(
            *({name: F.col(name) for name in names} for names in vars(scan).values())
        )
        carry_cols = summary_scan.over(group_window, ["_block._place"])
        row_cols = scan.over(Window.partitionBy("_block"), order_by)
        for name in row_cols:
            if name in scan.running_sums:
                carry_cols[name], row_cols[name] = carry_cols[name] - F.col(
                    name
                ), row_cols[name] + F.col(name)
            else:
                row_cols[name] = F.coalesce(row_cols[name], name)
        rows = rows.join(block_summaries.withColumns(carry_cols), "_block").withColumns(
            row_cols
        )
    return rows.drop("_block")


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    few_groups: bool = False,
) -> DataFrame:
    """Number each group's rows from 1, without gaps."""
    return apply_window_scans(
        rows,
        keys,
        order_by,
        WindowScan(running_sums={name: F.lit(1)}),
        few_groups=few_groups or not keys,
    )


def add_run_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    is_same_run: Callable[[Column, Column], Column] = F.equal_null,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add `run_no`, which numbers each group's maximal runs from 1, plus `value_before` and any `following` columns.

    A run continues while `is_same_run` holds for `value_col` in consecutive rows. The default is null-safe equality.
    """
    previous = F.col("value_before")
    neighbour_scan = WindowScan(
        previous={"value_before": F.struct(value_col)}, following=following or {}
    )
    run_scan = WindowScan(
        running_sums={
            "run_no": (
                previous.isNull() | ~is_same_run(previous[value_col], F.col(value_col))
            ).cast("int")
        }
    )
    return apply_window_scans(
        rows, keys, order_by, neighbour_scan, run_scan
    ).withColumn("value_before", previous[value_col])
