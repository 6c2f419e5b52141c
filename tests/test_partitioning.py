"""Results do not depend on how the work is partitioned."""

from __future__ import annotations

from tests.compare import normalize
from verdictflow import jobs


def test_summary_independent_of_shuffle_partitions(spark, data_dir):
    folder = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = jobs.run_summary(spark, folder)
            out.append(normalize(df.drop("avg_cost_usd", "total_cost_usd").collect()))
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
