"""The operators applied to whole tables: every job takes the session and a folder of ``<table>.parquet`` tables.

Vocabulary files are looked up in ``vocabularies``, by default the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import bpe, chat, lexical, minhash, mixing, neighbours, quality, sharding, simhash, spelling, token_counts, token_store, toxicity
from reelrank.session import scratch_folder
from reelrank.sources.tables import table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 8


def vocabulary_file(vocabularies: str | None = None, name: str = BYTE_VOCABULARY) -> str:
    return os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def document_quality(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Text counts, tokenizer fertility and verdict of every document."""
    docs = _read(spark, folder, "documents")
    measures = quality.quality_measures(docs["text"], docs["lang"], vocabularies or os.environ["TOKENIZER_DIR"])
    return docs.select("doc_id", measures.alias("measured")).select("doc_id", "measured.*")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth id."""
    return neighbours.nearest_vectors(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, in shards of near-equal bytes; the slot map is stored as version 1."""
    sized = sharding.sized_documents(_read(spark, folder, "documents"))
    path = scratch_folder(spark, "slot-map")
    sharding.save_slot_map(sharding.slot_map(sharding.slot_sizes(sized), SHARDS), path, 1)
    placed = sharding.shard_documents(sized, sharding.read_slot_map(spark, path, 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_token_files(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compressed files, and sum up what the files hold."""
    path = scratch_folder(spark, "token-files")
    token_store.write_token_files(_read(spark, folder, "documents"), path, vocabulary_file(vocabularies), END_ID)
    return token_store.read_token_files(spark, path)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fifth."""
    docs = _read(spark, folder, "documents")
    return toxicity.score_documents(docs, toxicity.train_toxicity(docs, _read(spark, folder, "labels")))


def encoded_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = _read(spark, folder, "documents")
    return docs.select("doc_id", bpe.round_trip(docs["text"], vocabulary_file(vocabularies)).alias("coded")).select("doc_id", "coded.*")


def document_token_counts(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(_read(spark, folder, "documents"), vocabulary_file(vocabularies))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations as training text, read it back and sum up every conversation."""
    return chat.conversation_digests(chat.format_conversations(conversations))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, with the size and target of its source."""
    mixed = mixing.mix_documents(_read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of every document; groups share at least 80 % of their four-word shingles, link by link."""
    return minhash.near_duplicate_groups(_read(spark, folder, "documents"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of all texts with their usual spelling."""
    return spelling.variant_groups(spelling.word_counts(docs))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return lexical.rank_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
