"""Turn a raw document table into tokens for training, in five stages.

Language identification drops documents without a clear language, line deduplication takes out
boilerplate, near-duplicate detection keeps one document of each group, mixing gives every source
its share of words, and encoding turns texts into tokens.  Each stage reads what the stage before
it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, language_id, line_dedup, minhash_dedup, source_mixing
from ledgerline.session import new_run_folder, stage

LEAST_LANGUAGE_SCORE = 0.5


def clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters whose best language is likelier than all others together."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    named = language_id.identify(docs, language_id.train(docs, vocabulary))
    return (named.filter((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE))
            .drop("lang_pred", "lang_score"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the lines that a tenth of their source's documents carry."""
    return (line_dedup.remove_boilerplate(docs).drop("lines_removed")
            .withColumn("n_chars", F.length("text").cast("long")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs.

    Rows with one id and one text are one document.  Different texts that share an id are documents of their own,
    and rows without an id all stay.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    repeated = stage(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated_ids")
    # keys of texts with a repeated id lie above 2^62, so that a document with an id of its own is kept before them
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    rows = (docs.join(repeated, "doc_id", "left_anti").withColumn(key, F.col("doc_id").cast("long"))
            .unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).withColumn(key, own)))
    groups = minhash_dedup.near_duplicates(rows, id_col=key)
    dropped = stage(groups.filter(~F.col("kept")).select(F.col("doc_id").alias(key)), "dropped_rows")
    return rows.join(dropped, key, "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return source_mixing.mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and their number, beside all columns but the text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_tokens", "ids", "decoded"))
    return bpe.encode_texts(docs, vocabulary, keep=others).drop("decoded")


STAGES = [
    ("language", clear_language),
    ("lines", without_boilerplate),
    ("near_duplicates", one_of_each_group),
    ("mix", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
