"""Results that developers' machines upload after evaluating on their own.

Uploads arrive with numbers as their runner wrote them, with gaps, and more than
once. ``load_result_uploads`` checks them, keeps one result per run and example,
and summarises the runs from what is stored. Everything seen is kept in two
tables beside the metric tables, ``uploaded_results`` and ``quarantined_uploads``;
a result depends on all uploads of its run, not on the order in which they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.numbers import utc_date
from verdictflow.operators.runs import run_aggregates
from verdictflow.sources.catalog import METRIC_SCHEMAS, MetricStore, conformed
from verdictflow.sources.rewrite import path_exists

NUMBERS = ["input_tokens", "output_tokens", "total_tokens", "latency_ms", "estimated_cost_usd"]
#: What a result row must hold.
REQUIRED = ["run_id", "agent_name", "example_id", "created_at"]
RUN = ["run_id", "agent_name"]


def conformed_uploads(uploads: DataFrame) -> DataFrame:
    """Every upload row, its numbers as the result table's types; broken ones are NULL."""
    types = {f.name: f.dataType for f in METRIC_SCHEMAS["eval_results"].fields}
    return uploads.withColumns({c: conformed(F.col(c), uploads.schema[c].dataType, types[c]) for c in NUMBERS})


def quarantine_reason(required: list[str] = REQUIRED):
    """Which required values a row lacks, as text; NULL if none."""
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return F.when(missing != "", F.concat(F.lit("missing "), missing))


def current_results(uploads: DataFrame) -> DataFrame:
    """The latest upload of each run's example, the highest id of those uploaded together."""
    rest = [c for c in uploads.columns if c not in (*RUN, "example_id", "uploaded_at", "upload_id")]
    newest = uploads.groupBy(*RUN, "example_id").agg(F.max(F.struct("uploaded_at", "upload_id")).alias("_newest"))
    rows = uploads.join(newest, [*RUN, "example_id"]).filter(F.struct("uploaded_at", "upload_id") == F.col("_newest"))
    return rows.select(*RUN, "example_id", *rest, "uploaded_at", "upload_id").dropDuplicates([*RUN, "example_id"])


class UploadedResults:
    """The two tables of seen uploads, beside the metric tables of ``store``."""

    def __init__(self, store: MetricStore):
        self.store, self.accepted, self.rejected = store, store.path("uploaded_results"), store.path("quarantined_uploads")

    def seen(self, path: str, like: DataFrame) -> DataFrame:
        spark = self.store.spark
        return spark.read.schema(like.schema).parquet(path) if path_exists(spark, path) else like.limit(0)

    def unseen(self, path: str, rows: DataFrame) -> DataFrame:
        return rows.join(self.seen(path, rows).select("upload_id"), "upload_id", "left_anti").select(rows.columns)


def load_result_uploads(store: MetricStore, uploads: DataFrame) -> DataFrame:
    """Load uploads into the result and run tables; returns the run rows of all uploaded runs.

    Rows without a required value are quarantined with the reason. Results are
    written first, then the run rows made from them, and last the note that the
    uploads were seen, so a load that was stopped is simply repeated. Loading the
    same uploads again, or older ones late, leaves the right result in place.
    """
    store.create_tables()
    log = UploadedResults(store)
    checked = conformed_uploads(uploads).withColumn("reason", quarantine_reason())
    good = checked.filter(F.col("reason").isNull()).drop("reason")
    bad = checked.filter(F.col("reason").isNotNull())
    new, new_bad = log.unseen(log.accepted, good).checkpoint(), log.unseen(log.rejected, bad)
    if not new.isEmpty():
        before = log.seen(log.accepted, good).join(new.select("run_id").distinct(), "run_id", "left_semi").select(new.columns)
        results = current_results(before.unionByName(new)).withColumn("run_date", utc_date(F.col("run_started_at")))
        store.replace_runs("eval_results", results)
        touched = results.groupBy(*RUN).agg(F.min("run_started_at").alias("started_at"))
        store.replace_runs("eval_runs", _run_rows(store, touched))
        new.write.mode("append").parquet(log.accepted)
    new_bad.write.mode("append").parquet(log.rejected)
    runs = store.read("eval_runs")
    return runs.join(log.seen(log.accepted, good).select(*RUN).distinct(), RUN, "left_semi").select(
        *RUN, "num_examples", "num_passed", "num_failed", "overall_pass_rate", "p50_latency_ms", "p90_latency_ms",
        "p99_latency_ms", "avg_cost_usd", "total_cost_usd", "total_input_tokens", "total_output_tokens", "total_tokens",
        "started_at")


def _run_rows(store: MetricStore, runs: DataFrame) -> DataFrame:
    """Run rows from the stored results of these runs."""
    stored = store.read("eval_results").join(runs.select(*RUN), RUN, "left_semi")
    metrics = run_aggregates(stored, runs, tuple(RUN))
    return metrics.join(runs, RUN).withColumns({
        "run_source": F.lit("upload"), "status": F.lit("SUCCESS"), "notes": F.lit("run_type=uploaded"),
        "run_date": utc_date(F.col("started_at"))})
