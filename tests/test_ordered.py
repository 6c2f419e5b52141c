"""Row numbers, percentiles and running maxima match a single-task window."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from verdictflow.operators import monitoring as M
from verdictflow.operators.ordered import numbered
from verdictflow.operators.runs import exact_percentiles


@pytest.fixture
def no_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def hot_rows(spark):
    """400,000 rows, half of them in one group, with text beside the order."""
    return spark.range(400_000).select(
        F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 50)).alias("g"),
        (F.xxhash64("id") % 1_000_000).alias("o"), "id", F.repeat(F.lit("text "), 20).alias("extra"))


def test_numbers_of_a_hot_group(spark, no_reuse):
    df = hot_rows(spark)
    got = numbered(df, ["g"], ["o", "id"], F.floor(F.col("o") / 5_000)).select("g", "id", "_rn", "_n")
    w = Window.partitionBy("g")
    want = df.select("g", "id", F.row_number().over(w.orderBy("o", "id")).cast("long"), F.count(F.lit(1)).over(w))
    assert got.count() == 400_000
    assert got.exceptAll(want).count() == 0


def test_percentiles_of_a_hot_group(spark, no_reuse):
    df = hot_rows(spark).withColumn("o", F.col("o") / 7)
    got = {r.g: (r.p50, r.p99) for r in exact_percentiles(df, ["g"], "o", [("p50", 0.5), ("p99", 0.99)]).collect()}
    values = df.select("g", "o").toPandas().groupby("g")["o"]
    assert got == {g: tuple(sorted(v)[round(p * (len(v) - 1))] for p in (0.5, 0.99)) for g, v in values}


def test_flaky_examples_brute_force(spark, data_dir):
    import datetime as dt
    results = spark.createDataFrame(
        [("r1", "e", True), ("r2", "e", False), ("r3", "e", True), ("r4", "e", None), ("r1", "f", True),
         ("r2", "f", True), ("r1", "g", False), ("r3", "g", True)],
        "run_id string, example_id string, overall_pass boolean")
    runs = spark.createDataFrame(
        [(f"r{i}", "a", "d", dt.datetime(2026, 1, i)) for i in range(1, 5)],
        "run_id string, agent_name string, dataset_table string, started_at timestamp")
    got = {(r.example_id, r.n_runs, r.n_pass, r.flips) for r in M.flaky_examples(results, runs).collect()}
    assert got == {("e", 3, 2, 2), ("g", 2, 1, 1)}
