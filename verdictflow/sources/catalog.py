"""The metric store: run, result, score and registry tables on shared storage.

Tables are Parquet directories under one root. ``eval_runs``,
``eval_results`` and ``eval_scores_long`` are partitioned by ``run_date``;
``agent_registry`` is not. Writes are set-based appends. Plain Parquet has no
row-level MERGE or DELETE, so upserts and deletes write the new contents
beside the table and then replace the affected partitions or the whole table.
A reader may briefly see a partition missing; a job stopped in between loses
nothing, as the next writer completes the rewrite (see ``rewrite``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdictflow.functions.numbers import integer_of_double, integer_of_text, parse_number
from verdictflow.sources.rewrite import finish_rewrite, path_exists, rewrite_table

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Target schemas. The third element is nullability; NOT NULL is checked by
# ``conform_to_schema`` because Parquet does not enforce it.
METRIC_SCHEMAS: dict[str, T.StructType] = {
    "agent_registry": _schema(
        ("agent_name", S, False), ("endpoint_name", S, False), ("endpoint_url", S, True),
        ("tools", T.ArrayType(S), True), ("supported_locations", T.ArrayType(S), True), ("owner", S, True),
        ("registered_at", TS, False), ("updated_at", TS, False),
    ),
    "eval_runs": _schema(
        ("run_id", S, False), ("mlflow_run_id", S, True), ("mlflow_experiment_id", S, True),
        ("agent_name", S, False), ("endpoint_name", S, True), ("dataset_table", S, True),
        ("dataset_version", S, True), ("run_source", S, True), ("triggered_by", S, True), ("git_sha", S, True),
        ("num_examples", I, True), ("num_passed", I, True), ("num_failed", I, True),
        ("overall_pass_rate", D, True), ("p50_latency_ms", D, True), ("p90_latency_ms", D, True),
        ("p99_latency_ms", D, True), ("avg_cost_usd", D, True), ("total_cost_usd", D, True),
        ("total_input_tokens", L, True), ("total_output_tokens", L, True), ("total_tokens", L, True),
        ("started_at", TS, False), ("finished_at", TS, True), ("status", S, True), ("notes", S, True),
        ("run_date", DT, True),
    ),
    "eval_results": _schema(
        ("run_id", S, False), ("agent_name", S, False), ("example_id", S, False), ("category", S, True),
        ("trace_id", S, True), ("request", S, True), ("response", S, True), ("expected_behavior", S, True),
        ("latency_ms", D, True), ("input_tokens", L, True), ("output_tokens", L, True),
        ("total_tokens", L, True), ("token_usage_source", S, True), ("estimated_cost_usd", D, True),
        ("overall_pass", B, True), ("created_at", TS, False), ("run_date", DT, True),
    ),
    "eval_scores_long": _schema(
        ("run_id", S, False), ("agent_name", S, False), ("example_id", S, False), ("category", S, True),
        ("scorer_name", S, False), ("value", S, True), ("numeric_value", D, True), ("pass_fail", S, True),
        ("rationale", S, True), ("created_at", TS, False), ("run_date", DT, True),
    ),
}
PARTITIONED = {"eval_runs", "eval_results", "eval_scores_long"}


_INTEGERS = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)


def conformed(column: Column, source: T.DataType, target: T.DataType) -> Column:
    """A column as the target type. What is no number, NaN, or too large for an
    integer target becomes NULL; numbers for integer targets are rounded half-to-even."""
    if isinstance(target, _INTEGERS):
        if isinstance(source, _INTEGERS):
            return column.try_cast(target)
        if isinstance(source, T.StringType):
            return integer_of_text(column).try_cast(target)
        if isinstance(source, T.DecimalType):
            return F.bround(column, 0).try_cast(target)
        return integer_of_double(column.cast("double")).try_cast(target)
    if isinstance(target, T.DoubleType):
        number = parse_number(column) if isinstance(source, T.StringType) else column.cast("double")
        return F.when(~F.isnan(number), number)
    return column.cast(target)


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Coerce rows to a target schema, in its column order (see ``conformed``).

    Columns the target lacks are dropped; columns the input lacks become NULL.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        (conformed(F.col(f.name), have[f.name], f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def null_violations(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows that hold NULL in a column the target declares NOT NULL (for
    checking a batch before writing it)."""
    required = [f.name for f in schema.fields if not f.nullable]
    cond = F.lit(False)
    for r in required:
        cond = cond | F.col(r).isNull()
    return df.filter(cond)


def enforce_not_null(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Fail the write task on a NULL in a NOT NULL column, checked while the
    rows are written rather than in a separate pass over them."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{table}.{f.name} must not be NULL"))
                       .cast(f.dataType)).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


class MetricStore:
    """The four metric tables under ``root`` (a shared, cluster-visible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def create_tables(self) -> None:
        """Create the four tables empty where absent (idempotent), and complete
        rewrites that an earlier job was stopped in. Writers call this first."""
        for name, schema in METRIC_SCHEMAS.items():
            finish_rewrite(self.spark, self.path(name), self._partition(name))
            if self.exists(name):
                continue
            w = self.spark.createDataFrame([], schema).write.mode("ignore")
            if name in PARTITIONED:
                w = w.partitionBy("run_date")
            w.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(METRIC_SCHEMAS[name]).parquet(self.path(name))

    def append(self, name: str, df: DataFrame, check_nulls: bool = True) -> None:
        """Append rows conformed to the table schema; an empty batch writes nothing."""
        schema = METRIC_SCHEMAS[name]
        rows = conform_to_schema(df, schema)
        if check_nulls:
            rows = enforce_not_null(rows, schema, name)
        if name == "eval_runs":  # runs of many dates: else each task writes a file for each of them
            rows = rows.hint("rebalance", "run_date")
        w = rows.write.mode("append")
        if name in PARTITIONED:
            w = w.partitionBy("run_date")
        w.parquet(self.path(name))

    def _partition(self, name: str) -> str | None:
        return "run_date" if name in PARTITIONED else None

    def replace(self, name: str, new_contents: DataFrame) -> None:
        """Replace a whole table with ``new_contents`` (which may read the table).
        Date partitions that end up empty disappear."""
        rows = conform_to_schema(new_contents, METRIC_SCHEMAS[name])
        rewrite_table(self.spark, self.path(name), rows, self._partition(name))

    def replace_runs(self, name: str, rows: DataFrame) -> None:
        """Store ``rows`` in place of all rows that the table holds of their runs.

        Only the dates of the new rows are rewritten, so a run must keep its
        ``run_date``. Replacing with the same rows changes nothing.
        """
        finish_rewrite(self.spark, self.path(name), "run_date")
        schema = METRIC_SCHEMAS[name]
        new = enforce_not_null(conform_to_schema(rows, schema), schema, name)
        dates = F.broadcast(new.select("run_date").distinct())  # days, however many rows
        old = self.read(name).join(dates, "run_date", "left_semi").select(schema.names)
        kept = old.join(new.select("run_id").distinct(), "run_id", "left_anti").select(schema.names)
        rewrite_table(self.spark, self.path(name), kept.unionByName(new), "run_date", whole=False)

    def delete_runs(self, name: str, run_ids: DataFrame) -> None:
        """Delete the rows of the given runs.

        Only their dates are rewritten. When a date loses all its rows the
        whole table is, since Spark's overwrite leaves a partition without
        new rows as it is.
        """
        finish_rewrite(self.spark, self.path(name), "run_date")
        t = self.read(name)
        ids = run_ids.select("run_id").distinct()
        dates = t.join(ids.withColumn("_gone", F.lit(True)), "run_id", "left").groupBy("run_date").agg(
            F.count("_gone").alias("gone"), F.count(F.lit(1)).alias("held")).filter("gone > 0").collect()
        if not dates:
            return
        keep = t.join(ids, "run_id", "left_anti")
        whole = any(d.gone == d.held for d in dates)
        if not whole:
            keep = keep.filter(F.col("run_date").isin([d.run_date for d in dates]))
        rewrite_table(self.spark, self.path(name), keep, "run_date", whole)


def upsert_registry(store: MetricStore, rows: DataFrame) -> DataFrame:
    """Upsert registry rows by agent_name, replacing every column of matched
    agents; agents absent from ``rows`` stay. Returns the new registry.

    One full outer join reads the updates exactly once, so even an input
    that is not repeatable (a sample, a limit) cannot drop or duplicate
    an agent.
    """
    store.create_tables()
    schema = METRIC_SCHEMAS["agent_registry"]
    others = [f.name for f in schema.fields if f.name != "agent_name"]
    updates = conform_to_schema(rows, schema).select("agent_name", F.struct(*others).alias("_u"))
    current = store.read("agent_registry").select("agent_name", F.struct(*others).alias("_c"))
    merged = current.join(updates, "agent_name", "full_outer").select(
        "agent_name", F.when(F.col("_u").isNotNull(), F.col("_u")).otherwise(F.col("_c")).alias("_r")
    ).select("agent_name", "_r.*")
    store.replace("agent_registry", merged)
    return store.read("agent_registry")


CASE_TABLE_SCHEMA = T.StructType([
    T.StructField("dataset_table", S), T.StructField("case_id", L), T.StructField("ordinal", L),
    T.StructField("inputs", T.StructType([T.StructField("messages", T.ArrayType(T.StructType([
        T.StructField("role", S), T.StructField("content", S)])))])),
    T.StructField("example_id", S), T.StructField("loaded_at", TS),
])


def merge_cases(spark: SparkSession, path: str, new_rows: DataFrame) -> DataFrame:
    """Create the case table at ``path`` if absent and merge ``new_rows`` into it
    by (dataset_table, inputs): a row of a later load replaces the stored row
    with the same key; within a load the lowest case_id wins. Returns the
    merged row count per dataset. Merging the same rows again changes nothing.
    """
    path = path.rstrip("/")
    finish_rewrite(spark, path)
    if not path_exists(spark, path):
        spark.createDataFrame([], CASE_TABLE_SCHEMA).write.mode("ignore").parquet(path)
    current = spark.read.schema(CASE_TABLE_SCHEMA).parquet(path)
    incoming = new_rows.select(*[F.col(f.name).cast(f.dataType) for f in CASE_TABLE_SCHEMA.fields])
    order = F.struct(F.col("loaded_at"), (-F.col("case_id")).alias("neg_id"))
    merged = current.unionByName(incoming).groupBy("dataset_table", "inputs").agg(
        F.max_by(F.struct("case_id", "ordinal", "example_id", "loaded_at"), order).alias("_r")
    ).select("dataset_table", "_r.case_id", "_r.ordinal", "inputs", "_r.example_id", "_r.loaded_at")
    rewrite_table(spark, path, merged)
    return spark.read.schema(CASE_TABLE_SCHEMA).parquet(path).groupBy("dataset_table").agg(
        F.count(F.lit(1)).alias("merged_rows"))
