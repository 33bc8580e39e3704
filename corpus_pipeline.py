"""Preparation of a text corpus for training, from raw documents to packed sequences.

Every stage reads what the one before it kept, written as Parquet in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.llm.language import UNKNOWN, learn_profiles, predict_language
from tabsmith.llm.mixing import mix_sources
from tabsmith.llm.packing import pack_documents
from tabsmith.llm.queries import TOKENIZER
from tabsmith.llm.repeats import remove_repeats
from tabsmith.llm.simhash import near_duplicates
from tabsmith.llm.tokens import tokenizer_file
from tabsmith.session import fresh_dir

ROW = "row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Number the rows in a written copy, where ids may repeat or be missing."""
    path = fresh_dir(docs.sparkSession, "corpus-rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, and name the language where it is missing.

    Without any labelled text there is nothing to learn from, and missing languages stay NULL.
    """
    found = predict_language(docs.where(F.col("text").rlike(r"\p{L}")), learn_profiles(docs))
    named = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce("lang", named)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the lowest id, if any has one."""
    rows = with_row_keys(docs)
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text")).withColumnRenamed("doc_id", ROW)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "bits", ROW)
    first = rows.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that the corpus repeats out of the texts."""
    # Rows without an id spread over all blocks by their text.
    keyed = docs.withColumn(ROW, F.coalesce("doc_id", F.xxhash64("text")))
    left = remove_repeats(keyed, id_column=ROW, as_text=True).withColumn("text", F.col("kept"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until every source has its share of the words."""
    rows = with_row_keys(docs)
    copies = mix_sources(rows, carry=[ROW]).where("copies > 0").select(ROW, "copies")
    repeated = rows.join(copies, ROW).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents into sequences of 4096 tokens, each of one language."""
    return pack_documents(docs, tokenizer_file(TOKENIZER), apart="lang")


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
