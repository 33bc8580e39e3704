"""Jobs that apply each corpus operator to its whole table below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .alignment import alignment_digest
from .fingerprints import fingerprint_documents
from .language import document_languages
from .licenses import find_licenses
from .mixing import mix_sources
from .ngrams import held_out_scores
from .packing import pack_documents
from .repeats import kept_digest
from .sharding import document_shards
from .simhash import near_duplicate_groups
from .spelling import count_words, spelling_variants
from .tokens import count_tokens, tokenizer_file
from .vectors import link_vectors

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def repeated_text_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that the corpus repeats."""
    return kept_digest(_documents(spark, sf_dir))


def source_mixture_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies of every document in a mixture with weighted sources."""
    return mix_sources(_documents(spark, sf_dir))


def license_notices_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(_documents(spark, sf_dir))


def linked_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings that are nearly equal within their label."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def sequence_packing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    return pack_documents(_documents(spark, sf_dir), tokenizer_file(TOKENIZER))


def language_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return document_languages(_documents(spark, sf_dir))


def simhash_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(_documents(spark, sf_dir))


def fingerprints_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version."""
    return fingerprint_documents(_documents(spark, sf_dir))


def text_scores_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a word-pair model of the corpus."""
    return held_out_scores(_documents(spark, sf_dir))


def token_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed 2048."""
    return count_tokens(_documents(spark, sf_dir), tokenizer_file(TOKENIZER))


def tokenizer_alignment_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document differently."""
    return alignment_digest(_documents(spark, sf_dir), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))


def shards_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document, in 40 shards of nearly equal bytes."""
    return document_shards(_documents(spark, sf_dir))


def spelling_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Misspelt words of all documents with the form that is written far more often."""
    return spelling_variants(count_words(_documents(spark, sf_dir)))
