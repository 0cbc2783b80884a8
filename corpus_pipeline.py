"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept and the folder of the source tables.  All but the last
return documents with the columns they got; extra columns pass through.  A
doc_id may be null or stand on several rows: from the near-duplicates to the mix,
documents also carry the column ``ROW_KEY``, which tells all rows apart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import bpe, mixing, quality, simhash, toxicity
from reelrank.llm.jobs import vocabulary_file
from reelrank.session import scratch_folder
from reelrank.sources.tables import table_path

#: Column with a key of its own for every row.
ROW_KEY = "corpus_row_key"


def _spare_name(docs: DataFrame) -> str:
    """A column name that the documents don't use."""
    return "_".join([*docs.columns, "extra"])


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents with their row keys, which are stored so that every later read finds the same ones."""
    if ROW_KEY in docs.columns:
        return docs
    path = scratch_folder(spark, "row-keys")
    docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; those without text go."""
    return docs.where(quality.quality_measures(docs["text"], docs["lang"], os.environ["TOKENIZER_DIR"])["kept"])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.where(toxicity.toxicity_score(docs["text"], model) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near-duplicates, one row: that with the smallest doc_id, or any if all are null."""
    docs = _with_row_keys(spark, docs)
    groups = simhash.near_duplicate_groups(docs.select(F.col(ROW_KEY).alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias(ROW_KEY), "component_id").join(docs.select(ROW_KEY, "doc_id"), ROW_KEY)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY))[ROW_KEY]
    return docs.join(members.groupBy("component_id").agg(first.alias(ROW_KEY)), ROW_KEY, "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that their sources reach their target weights."""
    docs, copies = _with_row_keys(spark, docs), _spare_name(docs)
    mixed = mixing.mix_documents(docs, key=ROW_KEY).where("copies > 0")
    taken = mixed.select(ROW_KEY, F.array_repeat(F.lit(0), F.col("copies").cast("int")).alias(copies))
    return docs.join(taken, ROW_KEY).withColumn(copies, F.explode(copies)).drop(ROW_KEY, copies)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a flag that they decode to its text."""
    return docs.select("doc_id", "source", bpe.encoded(docs["text"], vocabulary_file()).alias("coded")).select("doc_id", "source", "coded.*")


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents table; each result is written and read again by the next."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    saved = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{saved}/{number}")
        docs = spark.read.parquet(f"{saved}/{number}")
    return docs
