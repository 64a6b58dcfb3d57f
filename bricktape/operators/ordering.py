"""Distributed row number, rank and lag for tables or keys too large to sort in one task.

A standard window sends all rows of a partition key, or the whole table if unpartitioned, to one
task. These operators number the rows with a distributed sort and derive ranks and lags from that.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bricktape.functions.columns import ColumnOrName
from bricktape.operators.joins import Lookup
from bricktape.storage.scratch import checkpoint

# Small enough to spread blocks evenly across tasks, large enough that few rows are replicated.
BLOCK_ROWS = 256


def with_row_number(
    df: DataFrame, order_cols: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. ``order_cols`` must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the
    sizes of earlier partitions. The offset table has at most ``spark.sql.shuffle.partitions``
    rows. Range boundaries are sampled, so the checkpoint keeps them consistent across reads.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_counter", F.monotonically_increasing_id())
    )
    partition_stats = partitioned_df.groupBy("_slice").agg(
        F.count("*").alias("_rows"), F.max("_counter").alias("_end")
    )
    cumulative_rows = F.sum("_rows").over(Window.orderBy("_slice"))
    offsets = partition_stats.select(
        "_slice", (cumulative_rows - F.col("_end")).alias("_shift")
    )
    row_number = F.col("_counter") + F.col("_shift")
    return partitioned_df.join(F.broadcast(offsets), "_slice").select(
        *df.columns, row_number.alias(output_col)
    )


def with_rank(df: DataFrame, score_col: str, unique: str, output_col: str) -> DataFrame:
    """Rank all rows by descending ``score_col``; ties share a rank and leave a gap after it.

    Also sorting by the ``unique`` column lets a very common score span several partitions.
    """
    numbered_df = with_row_number(df, [F.desc(score_col), unique], output_col)
    row_ranges = numbered_df.groupBy(score_col).agg(
        F.min(output_col).alias("_first"), F.max(output_col).alias("_last")
    )
    ties = Lookup(
        row_ranges.filter(F.col("_first") < F.col("_last")).drop("_last"), [score_col]
    )
    rank = F.coalesce("_first", output_col).alias(output_col)
    return ties.attach_to(numbered_df, "left").select(*df.columns, rank)


def with_lag(
    df: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    output_col: str,
    *,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a struct of ``value_cols`` from the key's previous row, or null on its first row.

    ``order_cols`` must have no ties within a key. The window is partitioned into fixed-size blocks
    of consecutive rows, so it is unaffected by key skew. Each block's last row is replicated into
    the next block so that the first row there can read it.
    """
    row_number = F.col("_position")
    block_id = F.floor(row_number / block_rows)
    next_row_block_id = F.floor((row_number + 1) / block_rows)
    block_window = Window.partitionBy("_block").orderBy(row_number)
    same_key = F.lag(F.struct(*key)).over(block_window) == F.struct(*key)
    return (
        with_row_number(df, [*key, *order_cols], "_position")
        .withColumn("_block", F.explode(F.sequence(block_id, next_row_block_id)))
        .withColumn(
            output_col,
            F.when(same_key, F.lag(F.struct(*value_cols)).over(block_window)),
        )
        .filter(F.col("_block") == block_id)
        .select(*df.columns, output_col)
    )
