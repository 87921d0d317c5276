"""Turn raw documents into padded training batches, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it leaves; the last one
returns them with their batch. ``run`` writes every stage's result as Parquet below the
shared folder and reads it again, so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.disclosure import sanitise
from ridelens.llm.minhash import without_near_duplicates
from ridelens.llm.mixing import mix
from ridelens.llm.packing import pack
from ridelens.llm.text import word_count
from ridelens.llm.toxicity import fit_labelled, toxicity
from ridelens.session import fresh_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model learnt from all labels doesn't call toxic; null and empty texts stay."""
    model = fit_labelled(docs, spark.read.parquet(f"{str(folder).rstrip('/')}/labels.parquet"))
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles; null and empty texts stay."""
    return without_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data replaced, null texts as they are; n_chars, if there, follows the new text."""
    clean = sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the shares of their sources' weights, some of them several times; texts without words go."""
    return mix(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the padded batch each one belongs to."""
    return pack(docs, word_count(F.col("text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("length buckets", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, root = spark.read.parquet(f"{str(folder).rstrip('/')}/documents.parquet"), fresh_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
