"""Knowledge as one nested JSON document, flattened to the knowledge tables.

The document maps entity -> month ("1".."12") -> condition text for period
knowledge, and entity -> {best_months, description, avoid_months,
avoid_reason} for static knowledge. Reading it with an explicit MapType
schema and ``posexplode`` keeps the entities in document order; the result
has the same columns as the ``entity_months`` and ``entity_profiles``
tables, for one named agent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdictflow.operators.knowledge import period_knowledge, static_knowledge

PROFILE = T.StructType([
    T.StructField("best_months", T.ArrayType(T.IntegerType())),
    T.StructField("description", T.StringType()),
    T.StructField("avoid_months", T.ArrayType(T.IntegerType())),
    T.StructField("avoid_reason", T.StringType()),
])
DOCUMENT = T.StructType([
    T.StructField("weather_data", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
    T.StructField("vacation_data", T.MapType(T.StringType(), PROFILE)),
])


def read_knowledge_document(spark: SparkSession, path: str, agent_name: str) -> tuple[DataFrame, DataFrame]:
    """(entity_months, entity_profiles) rows for ``agent_name`` from a JSON document."""
    doc = spark.read.schema(DOCUMENT).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    return _flattened(doc.withColumn("agent_name", F.lit(agent_name)))


def _flattened(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    months = docs.select("agent_name", F.explode("weather_data").alias("entity", "by_month")).select(
        "agent_name", "entity", F.explode("by_month").alias("month", "conditions")
    ).select("agent_name", "entity", F.col("month").cast("int").alias("month"), "conditions")
    profiles = docs.select("agent_name", F.posexplode("vacation_data").alias("pos", "entity", "p")).select(
        "agent_name", "entity",
        F.expr("CASE WHEN entity IS NULL THEN NULL ELSE "
               "array_join(transform(split(entity, ' '), w -> concat(upper(substr(w, 1, 1)), substr(w, 2))), ' ') END")
        .alias("display_name"),
        "p.best_months", "p.description", "p.avoid_months", "p.avoid_reason",
    )
    return months, profiles


def write_knowledge_documents(entity_months: DataFrame, entity_profiles: DataFrame, path: str) -> None:
    """Write one document per agent as ``path/agent_name=<name>/``, replacing all
    that were there. Entities are trimmed and lower-cased. The knowledge tables
    are bounded by agents, entities and months, and so is each document."""
    by_month = period_knowledge(entity_months).groupBy("agent_name", "entity").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("month").cast("string"), "conditions")))).alias("by_month"))
    weather = by_month.groupBy("agent_name").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "by_month"))).alias("weather_data"))
    profile = F.struct(*PROFILE.names)
    vacation = static_knowledge(entity_profiles).groupBy("agent_name").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("entity", profile.alias("p"))))).alias("vacation_data"))
    docs = weather.join(vacation, "agent_name", "full_outer")
    docs.repartition("agent_name").write.mode("overwrite").partitionBy("agent_name").json(path)


def read_knowledge_documents(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(entity_months, entity_profiles) rows of all agents from ``write_knowledge_documents``."""
    schema = T.StructType([*DOCUMENT.fields, T.StructField("agent_name", T.StringType())])
    return _flattened(spark.read.schema(schema).option("mode", "FAILFAST").json(path))
