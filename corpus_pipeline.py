"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, folder), where folder holds the labels, and
returns a table, which is written as Parquet and read again for the next
stage. All but the last return the columns of the documents, whatever their
names: a stage works out its own values beside the whole row.

Defined cases: documents with null or empty texts fail the fixed quality
limits and leave at the first stage. Rows that repeat an id are told apart by
their texts, and of wholly equal rows one stays. An empty table gives an empty
result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.llm.ngram_join import without_copies
from verdictflow.llm.packing import pack, token_pieces
from verdictflow.llm.quality_rules import keep_good
from verdictflow.llm.substring_dedup import remove_repeated_passages
from verdictflow.llm.toxicity import THRESHOLD, fit_examples, with_toxicity


def quality(spark, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learned quality rules, or the fixed limits, reject."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def toxicity(spark, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are toxic."""
    index = fit_examples(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = with_toxicity(docs.select(F.struct("*").alias("whole")), index, "whole.text")
    return scored.where(F.col("score") < THRESHOLD).select("whole.*")


def near_duplicates(spark, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 in five-word shingles, keep the one with the least id."""
    return without_copies(docs, size=5, percent=80)


def repeated_passages(spark, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 20 words or more that an earlier document holds, and documents left without words."""
    kept = remove_repeated_passages(docs.select(F.struct("*").alias("whole")), "whole.doc_id", "whole.text").where("kept_text != ''")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.select(*[changed.get(c, F.col("whole").getField(c)).alias(c) for c in docs.columns])


def packing(spark, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the documents and their places in training sequences."""
    return pack(token_pieces(docs))


STAGES = [
    ("quality rules", quality),
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark, folder: str) -> DataFrame:
    """Apply all stages to the documents in folder; their tables stay under spark.checkpoint.dir."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        path = f"{out}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
