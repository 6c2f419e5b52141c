"""Time spent in the spans of traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def own_times(spans: DataFrame) -> DataFrame:
    """Per span: its length, and the part that none of its children covers, in microseconds.

    Each span takes part as itself and as a child of its parent, so one shuffle
    brings children and parent together. Going through the children by start, a
    running maximum of their ends shows what each covers anew. Spans that end
    before they start have no length and cover nothing.
    """
    at = [F.unix_micros("start_time").alias("start"), F.unix_micros("end_time").alias("end")]
    own = spans.select("trace_id", F.col("span_id").alias("of"), F.lit(0).alias("child"), *at, "span_type", "name")
    child = spans.filter(F.col("parent_span_id") != F.col("span_id")).select(
        "trace_id", F.col("parent_span_id").alias("of"), F.lit(1).alias("child"), *at).filter("end > start")
    order = Window.partitionBy("trace_id", "of").orderBy("child", "start")
    x = own.unionByName(child, allowMissingColumns=True).withColumn("parent", F.first(F.struct("child", "start", "end")).over(order))
    x = x.filter(F.col("parent.child") == 0).withColumn(
        "until", F.when(F.col("child") == 1, F.least("end", "parent.end")))
    reached = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    covered = F.col("until") - F.greatest(F.col("start"), F.col("parent.start"), reached)
    x = x.withColumn("covered", F.greatest(covered, F.lit(0)))
    g = x.groupBy("trace_id", "of").agg(
        F.sum("covered").alias("covered"), F.max("span_type").alias("span_type"), F.max("name").alias("name"),
        F.max(F.when(F.col("child") == 0, F.greatest(F.col("end") - F.col("start"), F.lit(0)))).alias("length"))
    covered = F.when(F.col("length") > 0, F.coalesce("covered", F.lit(0))).otherwise(0)
    return g.select("trace_id", F.col("of").alias("span_id"), "span_type", "name", "length", (F.col("length") - covered).alias("own"))


def trace_time_breakdown(traces: DataFrame, spans: DataFrame) -> DataFrame:
    """Per agent and kind of span: how many, their time, and the time that is their own."""
    agents = traces.select("trace_id", "agent_name").dropDuplicates(["trace_id"])
    g = own_times(spans).join(agents, "trace_id").groupBy("agent_name", "span_type", "name").agg(
        F.count(F.lit(1)).alias("n_spans"), F.sum("length").alias("total"), F.sum("own").alias("own"))
    agent = F.sum("own").over(Window.partitionBy("agent_name"))  # a few kinds of span per agent
    return g.select("agent_name", "span_type", "name", "n_spans", (F.col("total") / 1000).alias("total_ms"),
                    (F.col("own") / 1000).alias("self_ms"), F.try_divide(F.col("own"), agent).alias("share"))
