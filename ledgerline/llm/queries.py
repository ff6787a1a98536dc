"""Ready-made jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import lm_scoring
from ledgerline.llm.bpe import encode_texts
from ledgerline.llm.embedding_dedup import near_duplicate_vectors
from ledgerline.llm.language_id import identify, train
from ledgerline.llm.line_dedup import remove_boilerplate
from ledgerline.llm.minhash_dedup import near_duplicates
from ledgerline.llm.passages import shared_passages
from ledgerline.llm.source_mixing import with_copies
from ledgerline.llm.substring_dedup import remove_repeats
from ledgerline.llm.top_k import top_inner_products, whole_components
from ledgerline.llm.toxicity import fit, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one to keep of each."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def document_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines removed because a tenth of its source's documents carry them."""
    cleaned = remove_boilerplate(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "source", "lines_removed", F.length("text").alias("n_chars_left"),
                          F.sha2(F.col("text"), 256).alias("text_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix of all sources weighted 1, 2, 3 in turn."""
    mixed = with_copies(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and decoded text, vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(_table(spark, folder, "documents"), vocabulary, digests=True)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.filter(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred",
                    F.col("lang_score").alias("score")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector, components in steps of 1/256."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", whole_components(F.col("embedding"), 256).alias("items"))
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from the labelled examples."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    index = fit(docs, _table(spark, folder, "labels").filter(~held_out))
    return (score_toxicity(docs, index)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "evidence"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of 0.93 or more, and the one to keep of each."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes removed because 100-byte strings around them start earlier in the table."""
    return remove_repeats(_table(spark, folder, "documents"), digest=True)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of about 50 words or more that a document shares with an earlier one."""
    return shared_passages(_table(spark, folder, "documents"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of the texts, a seventh of the ids held out from it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = lm_scoring.train(docs.filter(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    scored = lm_scoring.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
