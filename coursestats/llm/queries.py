"""The language-model operators applied to the stored tables, each over the whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursestats.llm import (
    embedding_dedup, html_text, line_dedup, minhash_dedup, mixing, packing, quality, search, sharding,
    token_files, toxicity, url_filter,
)
from coursestats.llm.url_filter import Rule
from coursestats.sources.tables import read_table
from coursestats.workspace import checkpoint_root

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"

URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def rank_file(folder: str | None = None) -> str:
    """Path of the vocabulary's rank file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def word_vocabulary(folder: str | None = None) -> str:
    """Path of the word-level vocabulary; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    return toxicity.grade_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and keep-or-drop of every embedding vector."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    pieces = packing.tokenize_documents(
        read_table(spark, data_dir, "documents"), rank_file(), keep_ids=False)
    return packing.pack_pieces(pieces)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(documents, mixing.ranked_weights(documents)).select(
        "doc_id", "size", "source_size", "target", "taken", "shard")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and keep-or-drop of every document."""
    return quality.judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return line_dedup.remove_boilerplate_lines(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, with shards of nearly equal size."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies and keep-or-drop of every document."""
    return minhash_dedup.near_duplicate_documents(read_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search.search_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files written."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/coursestats-tokens/{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, word_vocabulary())
    return token_files.read_token_files(spark, folder, keep_ids=False)
