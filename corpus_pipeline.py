"""From raw documents to token ids: quality rules, near-duplicates, repeated passages, mixing, tokens.

Each stage takes a session, the documents its predecessor kept and the data folder.  Its
result is written as Parquet in the shared checkpoint folder and read back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import byte_bpe
from playlog.llm.mixing import document_size, mix_sources
from playlog.llm.quality_rules import judge_documents
from playlog.llm.queries import MIX_SHARE, SOURCE_WEIGHTS
from playlog.llm.repeated_text import remove_repeats
from playlog.llm.simhash import simhash_groups
from playlog.session import stage
from playlog.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Documents with a new text and its length, in the columns of the documents table."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules; the others keep the lines that pass."""
    judged = judge_documents(docs.select(COLUMNS))
    return _with_text(judged.where("kept"), F.col("cleaned"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every SimHash group."""
    kept = simhash_groups(docs).where("id = component_id").select(F.col("id").alias("doc_id")).distinct()
    return docs.select(COLUMNS).join(kept, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes that occur earlier; characters cut in half go too."""
    cut = remove_repeats(docs, whole_characters=True, along=COLUMNS)
    return _with_text(cut.select("row.*", "kept"), F.col("kept").cast("string"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source reaches its share of the mix."""
    sizes = docs.select(F.col("doc_id").alias("id"), "source", document_size(F.col("text")).alias("size"))
    takes = mix_sources(sizes, SOURCE_WEIGHTS, MIX_SHARE).where("takes > 0").select(F.col("id").alias("doc_id"), "takes")
    repeated = docs.select(COLUMNS).join(takes.dropDuplicates(["doc_id"]), "doc_id")
    return repeated.withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("takes").cast("int")))).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return byte_bpe.encode_texts(docs, byte_bpe.rank_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", clean_lines),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("token ids", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
