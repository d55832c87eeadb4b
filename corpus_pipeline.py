"""Prepare a text corpus for training a language model, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of the
other tables, and returns a DataFrame. ``run`` writes each result to the shared
folder as Parquet and hands the written table on, so a lost executor never costs more
than one stage.

An empty table passes through all stages. Null texts are kept: they are neither junk,
duplicates nor leaks. Rows are told apart by their id and text: of equal rows one stays, unless its text is
null or has no words, and rows that share an id but not a text are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.llm import decontamination, mixing, near_duplicates, quality_model, secret_scan
from splitlens.session import scratch_path, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model takes for toxic or poor."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality_model.scored_documents(docs, labels)
    return scored.where(F.col("quality_kept") | F.col("text").isNull()).select(*docs.columns)


def keyed(docs: DataFrame) -> tuple[DataFrame, bool]:
    """Each row with a key, and whether all keys are ids.

    The key is the row's id, or a hash of id and text where several rows share the id or lack one.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("again")).checkpoint()
    row = F.struct(*docs.columns).alias("row")
    if repeated.isEmpty():
        return docs.select(F.col("doc_id").cast("bigint").alias("key"), row), True
    rows = docs.select("doc_id", "text", row).join(repeated, F.col("doc_id") == F.col("again"), "left")
    key = F.when(F.col("again").isNull() & F.col("doc_id").isNotNull(), F.col("doc_id")).otherwise(F.xxhash64("doc_id", "text"))
    return rows.select(key.alias("key"), "row"), False


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, one with the smallest id."""
    work_dir(spark)
    rows, by_id = keyed(docs)
    groups = near_duplicates.near_duplicate_components(rows.select(F.col("key").alias("doc_id"), "row.text"))
    groups = groups.where("n_shingles > 0").withColumnRenamed("doc_id", "key")
    if by_id:  # a group is named after its smallest id
        return rows.join(groups.where("key <> component_id"), "key", "left_anti").select("row.*")
    # Written out, as what follows reads the groups twice: their plan is long, and planning it twice over takes memory.
    groups = groups.groupBy("key", "component_id").agg(F.count("*").alias("copies")).checkpoint()
    members = groups.join(rows.select("key", "row.doc_id").distinct(), "key")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    members = members.join(first, "component_id").select("key", "copies", (F.col("key") == F.col("first.key")).alias("stays")).checkpoint()
    left = rows.join(members.where("not stays"), "key", "left_anti")
    copied = members.where("stays and copies > 1")
    if copied.isEmpty():
        return left.select("row.*")
    single = left.join(copied, "key", "left_anti").union(left.join(copied, "key", "left_semi").dropDuplicates(["key"]))
    return single.select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    work_dir(spark)
    rows, _ = keyed(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontamination.contaminated(rows.select(F.col("key").alias("doc_id"), "row.text"), benchmark)
    return rows.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by marks and count the characters anew."""
    masked = docs.withColumn("text", secret_scan.masked(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources to their target weights and give every row its training block."""
    return mixing.mixed(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
