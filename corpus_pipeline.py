"""From raw documents to token ids: the corpus operators as one pipeline.

Every stage takes (spark, docs, data_dir) and works on all rows that the stage
before it kept; `data_dir` holds the labels and the benchmark. `run` writes what
each stage returns to the session's checkpoint folder and reads it back, so a lost
executor costs a part of one stage at most.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.byte_pairs import encode_texts
from scorewright.llm.decontamination import drop_contaminated
from scorewright.llm.line_dedup import remove_repeated_lines
from scorewright.llm.near_dup import keep_one_per_group
from scorewright.llm.quality import keep_good_texts
from scorewright.llm.queries import QUALITY_THRESHOLD, byte_vocabulary, quality_labels
from scorewright.session import ensure_checkpoint_dir
from scorewright.sources.tables import table_path


def reject_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    ensure_checkpoint_dir(spark)
    return keep_good_texts(docs, quality_labels(spark, data_dir), QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one; n_chars follows the text."""
    ensure_checkpoint_dir(spark)
    cleaned = remove_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    ensure_checkpoint_dir(spark)
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    ensure_checkpoint_dir(spark)
    return drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, their number, and whether they decode to its text."""
    texts = docs.select(F.struct("doc_id", "source", F.sha2("text", 256).alias("digest")).alias("doc"), "text")
    return encode_texts(texts, byte_vocabulary(), "doc").select(
        "doc.doc_id",
        "doc.source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.coalesce("doc.digest", F.sha2(F.lit("").cast("binary"), 256))).alias("round_trip"),
    )


STAGES = [
    ("quality", reject_poor_texts),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    folder = os.path.join(ensure_checkpoint_dir(spark), f"corpus-{uuid.uuid4()}")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
