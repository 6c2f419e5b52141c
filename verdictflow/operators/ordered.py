"""Row numbers within groups, without one task per group.

A window partitioned by a group key alone sorts each whole group in one task,
so a group holding a large share of all rows serialises there. ``numbered``
cuts groups into buckets by value. The bucket of a row depends on the row
alone, so the numbers within buckets and the counts of earlier buckets always
fit together, however Spark partitions either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: list[str], order: list[str], bucket: Column) -> DataFrame:
    """Add ``_rn`` (1-based row number within the group in ``order``) and
    ``_n`` (the group's row count).

    ``bucket`` must never fall as rows follow each other in ``order``. Rows
    that tie in ``order`` are numbered in any order.
    """
    rows = df.withColumn("_bucket", bucket)
    local = rows.withColumn("_local", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_count"))
    counts = counts.select(
        *group, "_bucket",
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"),
        F.sum("_count").over(Window.partitionBy(*group)).alias("_n"),
    )
    return local.join(counts, [*group, "_bucket"]).withColumn("_rn", F.col("_local") + F.col("_before")) \
        .drop("_bucket", "_local", "_before")


def as_of_join(rows: DataFrame, at: str, changes: DataFrame, since: list[str], group: list[str],
               bucket_s: int = 86_400) -> DataFrame:
    """Give each row the columns of the change in force at its time: the last
    of its group's changes, in the order of ``since``, whose ``since[0]`` is not
    after ``at``; NULL before the first change.

    Rows and changes of a group meet in the bucket of time (a day by default)
    they fall in, sorted once, so no row is paired with every change and a
    group with a large share of all rows is spread over its days. The last
    change of earlier buckets, a table with one row per group and bucket,
    serves the rows of a bucket before its own first change. Both times must not be
    NULL; column names of ``changes`` other than the group must be new.
    """
    order = [*since, *[c for c in changes.columns if c not in (*since, *group)]]

    def bucket(time: str) -> Column:
        return F.floor(F.unix_micros(F.col(time)) / F.lit(bucket_s * 1_000_000))

    new = changes.select(*group, bucket(since[0]).alias("_bucket"), F.col(since[0]).alias("_at"),
                         F.struct(*order).alias("_change"))
    asked = rows.select(*group, bucket(at).alias("_bucket"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    upto = Window.partitionBy(*group, "_bucket").orderBy("_at", F.col("_row").isNotNull(), "_change") \
        .rowsBetween(Window.unboundedPreceding, 0)
    both = asked.unionByName(new, allowMissingColumns=True).withColumn(
        "_now", F.last("_change", ignorenulls=True).over(upto)).filter(F.col("_row").isNotNull())
    ends = new.groupBy(*group, "_bucket").agg(F.max("_change").alias("_end")).unionByName(
        asked.select(*group, "_bucket").distinct(), allowMissingColumns=True)
    ends = ends.groupBy(*group, "_bucket").agg(F.max("_end").alias("_end"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(*group, "_bucket", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    return both.join(before, [*group, "_bucket"]).select("_row.*", F.coalesce("_now", "_before").alias("_c")).select(
        *rows.columns, *[F.col(f"_c.{c}").alias(c) for c in order])
