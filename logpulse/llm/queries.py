"""Ready-to-run corpus jobs over a folder of Parquet tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import align, counts, mix, naming, nearest, pack, pages, phrases, private, quality, similar, toxicity, wavelet
from logpulse.llm.frames import read
from logpulse.llm.tokens import tokenizer_file
from logpulse.session import fresh_dir


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5 : 2 : 1, takes of every document."""
    mixed = mix.choose_copies(read(spark, tables_dir, "documents"))
    first = ["doc_id", "size", "source_size", "target", "taken"]
    return mixed.select(*first, *[c for c in mixed.columns if c not in first])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's token pieces lie in training sequences of 2,048 tokens."""
    return pack.pack_documents(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text, and the one of each group that stays."""
    return naming.find_copies(read(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, counted into a new cache."""
    return counts.count_tokens(
        read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), fresh_dir(spark, "token-counts")
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents' ids written to wavelet-matrix shards and read back from them."""
    path = fresh_dir(spark, "token-shards")
    wavelet.write_shards(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return wavelet.read_documents(spark, path)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    return nearest.top_products(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similar.similar_groups(read(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.score_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from trusted ones and the rest."""
    return quality.score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_main_text(read(spark, tables_dir, "pages"))


def strong_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language, of those that occur a hundred times."""
    return phrases.collocations(read(spark, tables_dir, "documents"))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds e-mail addresses, network addresses, card or phone numbers."""
    return private.private_digest(private.find_private(read(spark, tables_dir, "documents")))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies fit each other in every document."""
    return align.align_tokens(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
