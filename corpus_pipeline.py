"""Prepare a document corpus for language-model training.

Each stage works on all documents that the one before has kept:

1. identify languages, and drop documents without a recognisable one;
2. drop documents that a language model of trusted text predicts badly;
3. keep one document of each group of near copies;
4. remove passages that repeat earlier ones;
5. pack what is left into training sequences.

Stages name documents by their ids. Rows without an id are dropped at the start,
and rows that share an id are one document: if one of them is rejected, all go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import language, near_text, packing, quality, substrings
from wordloom.session import new_output_dir
from wordloom.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without an id and those in no known language: null texts,
    texts without a letter, and those whose likeliest language scores under a half."""
    docs = docs.where("doc_id is not null")
    found = language.identify(docs, "true").where("lang_pred = 'und' or score < 0.5")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def judge_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the model of trusted text predicts badly."""
    found = quality.judge_quality(docs, quality.trusted_documents(spark, data_dir))
    return docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    found = near_text.near_duplicates(docs)
    return docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 20 words or more that an earlier document holds, or
    the same one before. Texts without any keep their white space; documents of
    which nothing is left go."""
    found = substrings.remove_repeats(docs, tidy=False).where("text != ''")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack(docs, packing.word_tokenizer())


STAGES = [
    ("language identification", identify_languages),
    ("quality classifier", judge_quality),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to the shared
    folder and read again by the next stage."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
