"""The operators of this package applied to the tables of a data folder.

Each function takes a session and the folder that holds ``documents``, ``pages`` and
``embeddings`` as Parquet, and returns one row per row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import byte_bpe
from playlog.llm.mixing import document_size, mix_sources
from playlog.llm.part_codes import compress_vectors
from playlog.llm.quality_rules import judge_documents
from playlog.llm.repeated_text import remove_repeats
from playlog.llm.shared_passages import remove_shared_passages
from playlog.llm.simhash import simhash_groups
from playlog.llm.token_files import read_tokens, write_sequences
from playlog.llm.url_rules import judge_urls
from playlog.llm.vector_groups import vector_groups
from playlog.llm.warc import read_archives, write_archives
from playlog.sources.tables import read_table

#: Verdict and rule; a rule is a host with its subdomains and the start of a path.
URL_RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
    ("block", "net/es/"), ("block", "net/fr/"),
]
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5
END_ID = 2


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, rule string")
    return judge_urls(read_table(spark, folder, "pages"), rules).withColumnRenamed("id", "page_id")


def long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC bundles and read every record back."""
    index = write_archives(read_table(spark, folder, "pages"))
    return read_archives(index).drop("payload").withColumnRenamed("id", "page_id")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more; the smallest id of a group is kept."""
    groups = vector_groups(read_table(spark, folder, "embeddings"))
    return groups.withColumnRenamed("id", "vec_id").withColumn("kept", F.col("vec_id") == F.col("component_id"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = byte_bpe.rank_file()
    decoded = byte_bpe.decode_texts(byte_bpe.encode_texts(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document, and its group of near-duplicates at three differing bits."""
    groups = simhash_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    return judge_documents(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 150% of all words takes, by source weights."""
    docs = read_table(spark, folder, "documents")
    sizes = docs.select(F.col("doc_id").alias("id"), "source", document_size(F.col("text")).alias("size"))
    return mix_sources(sizes, SOURCE_WEIGHTS, MIX_SHARE).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("takes") * F.col("size")).alias("taken"))


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as fixed-length token sequences and read every document's ids back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_sequences(read_table(spark, folder, "documents"), tokenizer, END_ID)
    return read_tokens(index).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings and what the codes leave out, also summed by label."""
    return compress_vectors(read_table(spark, folder, "embeddings")).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.col("codebooks").alias("codebooks_sha256"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document holds."""
    return remove_shared_passages(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
