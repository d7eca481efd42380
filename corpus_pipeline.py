"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents that
go on; its result is written as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plancraft.llm.exact_duplicates import drop_exact_duplicates
from plancraft.llm.jobs import default_piece_model
from plancraft.llm.mixing import mix
from plancraft.llm.near_duplicates import drop_near_duplicates
from plancraft.llm.pieces import encode_texts, read_model
from plancraft.llm.repetition import keep_varied
from plancraft.llm.texts import read_documents
from plancraft.session import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Short and repetitive documents go."""
    return keep_varied(docs)


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts the one with the largest id stays."""
    return drop_exact_duplicates(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are left out or repeated so that sources reach their target weights."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts get their token ids."""
    return encode_texts(docs, read_model(default_piece_model()))


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", one_of_each_text),
    ("near dedup", one_of_each_group),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
