"""Prepares a corpus for training: filters toxic texts and copies, masks secrets, packs sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.llm.jaccard_join import one_of_each_class
from logwarden.llm.packing import packed_sequences
from logwarden.llm.queries import toxicity_models
from logwarden.llm.secret_scan import train_forest, without_secrets
from logwarden.llm.sentence_spans import without_repeated_spans
from logwarden.llm.toxicity import without_toxic_texts
from logwarden.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models do not reject."""
    return without_toxic_texts(docs, toxicity_models(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return one_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left without text go."""
    return without_repeated_spans(docs).where("n_cut = 0 or trim(text) <> ''").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their credentials masked."""
    return without_secrets(docs, train_forest(spark)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: the place and the token ids of every piece."""
    return packed_sequences(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages in order to the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
