"""Numbering rows in order within groups, without one task per group.

A window `row_number()` over `partitionBy(group)` sends a whole group to one
task. Survey keys are skewed (a placeholder member sits in half of all teams,
global numberings have a single group), so positions are computed from a
range-partitioned sort instead:

1. range-partition and sort by (group, order); a hot group spans many
   partitions, each one holding a contiguous slice of it;
2. tag rows with their partition and a within-partition row id; the result
   is checkpointed to the session's checkpoint folder so that every later
   read sees the same partition assignment, even after a lost executor;
3. count rows per (group, partition); a running sum over those counts
   (at most one row per partition and group) gives each slice's offset;
4. position = offset + row id - first row id of the slice + 1.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.session import ensure_checkpoint_dir


def _sort_exprs(by, order):
    out = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in by]
    for o in order:
        out.append(F.col(o).asc() if isinstance(o, str) else o)
    return out


def number_rows(
    df: DataFrame,
    by: list[str],
    order: list,
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add `name` = 1, 2, ... within each `by` group following `order`.

    `order` holds column names (ascending) or sort Columns such as
    `F.col('t').asc_nulls_last()`; it should be a total order within a group,
    otherwise tied rows get their positions in an unspecified order. Null
    group keys form their own group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = _sort_exprs(by, order)
    ranged = (
        df.repartitionByRange(partitions, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_nr_part", F.spark_partition_id())
        .withColumn("_nr_row", F.monotonically_increasing_id())
    ).checkpoint(eager=True)

    keys = [F.col(c).alias(f"_nr_k{i}") for i, c in enumerate(by)]
    slices = ranged.groupBy(*keys, F.col("_nr_part").alias("_nr_p")).agg(
        F.min("_nr_row").alias("_nr_first"), F.count(F.lit(1)).alias("_nr_n")
    )
    before = Window.partitionBy(*[f"_nr_k{i}" for i in range(len(by))]).orderBy("_nr_p").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slices = slices.withColumn("_nr_before", F.coalesce(F.sum("_nr_n").over(before), F.lit(0)))

    cond = [ranged[c].eqNullSafe(slices[f"_nr_k{i}"]) for i, c in enumerate(by)]
    cond.append(ranged["_nr_part"] == slices["_nr_p"])
    pos: Column = (F.col("_nr_before") + F.col("_nr_row") - F.col("_nr_first") + 1).cast("int")
    return (
        ranged.join(slices, cond, "inner")
        .select(*[ranged[c] for c in df.columns], pos.alias(name))
    )
