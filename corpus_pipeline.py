"""Prepare a training corpus: from raw documents to shards, in five stages.

Each stage takes the documents that the one before it kept, and its decisions
show in what it returns.  All but the last return the columns of the documents.
Rows without a doc_id leave at the near-duplicate stage, as do repeated ones;
null and empty texts leave with the texts of no language.  An empty table
passes through all stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.config import shared_dir
from farelens.llm import decontamination, language, mixing, near_dedup, sharding
from farelens.llm.marks import with_mark
from farelens.llm.storage import stored

SHARDS = 24
LEAST_LANGUAGE_SCORE = 0.1
"""Texts that share this little with every profile are in none of the languages."""


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every language of the corpus."""
    found = language.identify(docs, language.learn_profiles(docs))
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles.

    Only documents that may go are shuffled: those that aren't kept and those
    whose doc_id is repeated.
    """
    found = near_dedup.near_duplicates(docs).where("doc_id is not null").groupBy("doc_id")
    doubtful = stored(found.agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1"))
    marked = with_mark(docs.where("doc_id is not null"), doubtful.select("doc_id"), "doc_id", "doubtful__")
    open_rows = marked.where("doubtful__").join(doubtful.where("not kept").select("doc_id"), "doc_id", "left_anti")
    return marked.where("not doubtful__").select(docs.columns).union(open_rows.dropDuplicates(["doc_id"]).select(docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten words in a row of a benchmark item, or all of a shorter one."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.benchmark_hits(docs, benchmark).where("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their weights; a document taken several times has as many rows."""
    _, taken = mixing.mix(docs)
    counts = taken.where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies__"))
    return docs.join(counts, "doc_id").withColumn("copy__", F.explode(F.sequence(F.lit(1), F.col("copies__")))).select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every row in one of 24 shards of nearly equal size: doc_id, size, text_crc32, shard, slot."""
    return sharding.shard(docs, SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored as Parquet in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
