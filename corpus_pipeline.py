"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
stored before the next one reads it.  All but the last return the columns
of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm import language, mixing, near_duplicates, packing, secrets
from hourloom.plans.workspace import stored


def label_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language; ``lang`` becomes the predicted one.

    With no labelled document to learn from, all stay as they are.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs
    labelled = language.identify_languages(docs, model, keep=tuple(docs.columns))
    known = labelled.filter(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest id.

    Different texts under one id are different documents.
    """
    return near_duplicates.one_of_each_class(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a placeholder; all documents stay."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many words as came in, with sources weighing the square root of their size.

    Small sources repeat up to three times; large ones are sampled.
    """
    return mixing.repeat_documents(mixing.mix_sources(docs, F.sqrt("source_size"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 1,024 tokens."""
    return packing.pack_corpus(docs)


STAGES = [
    ("language identification", label_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
