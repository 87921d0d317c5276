"""The text and embedding operators applied to the tables of one folder.

Each function takes (spark, folder), where the folder holds ``<table>.parquet``, and
returns one row per row of its table unless it says otherwise.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import toxicity as tox
from ridelens.llm.minhash import near_duplicates
from ridelens.llm import byte_pairs, merkle, mixing
from ridelens.llm.collisions import linked_vectors
from ridelens.llm.disclosure import KINDS, find_personal_data, joined_spans
from ridelens.llm.kmeans_tree import nearest_neighbours
from ridelens.llm.main_text import extract_text
from ridelens.llm.packing import pack
from ridelens.llm.phrases import collocations
from ridelens.llm.text import in_fold, lower_ascii, word_count
from ridelens.llm.url_rules import ALLOW, BLOCK, judge_url

#: Sites and sections that the crawl takes or leaves: verdict, host, path.
SITE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the rest is held out for judging."""
    docs, held_out = table(spark, folder, "documents"), in_fold(F.col("doc_id"), 5, 0)
    model = tox.fit_labelled(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), tox.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    found = near_duplicates(table(spark, folder, "documents"), words=3, percent=85)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), "kept")


def length_bucket_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Padded batches of documents within a token budget, counting words as tokens."""
    docs = table(spark, folder, "documents").select("doc_id", word_count(F.col("text")).alias("words"))
    return pack(docs, F.col("words")).drop("words")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    taken = mixing.copies(table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = table(spark, folder, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the site rules allow each page's URL."""
    return table(spark, folder, "pages").select("page_id", judge_url(F.col("url"), SITE_RULES).alias("v")).select("page_id", "v.*")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    found = find_personal_data(table(spark, folder, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined_spans(F.col("spans")), 256).alias("base_sha256"),
                        joined_spans(F.array_sort(F.concat("spans", "terms"))).alias("spans"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return linked_vectors(table(spark, folder, "embeddings")).withColumnRenamed("component", "component_id")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in the dataset's Merkle tree, and a check that the tree tells changed texts.

    For every fifth document or so, picked by its key, the text is lower-cased before its
    witness is followed to the root; such a row verifies only if that changed nothing.
    """
    def leaf(text):
        return merkle.row_hash(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    changed = F.when(in_fold(F.col("doc_id"), 5, 0), leaf(lower_ascii(F.col("text")))).alias("changed")
    placed = merkle.manifest(table(spark, folder, "documents"), F.col("source"), F.col("doc_id"), leaf(F.col("text")), F.col("doc_id"), changed)
    proof = F.sha2(F.lower(F.array_join(F.transform("witness", F.hex), "")), 256)
    reached = placed.withColumn("folded", merkle.folded(F.coalesce("changed", "leaf"), F.col("witness")))
    digests = [F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot", "root")]
    return reached.select("doc_id", *digests, proof.alias("proof_sha256"), F.lower(F.hex("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most strongly bound phrases of each language."""
    return collocations(table(spark, folder, "documents"), most=2000)


def byte_pair_ids(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token ids of every document, and the text that they decode to, as counts and digests.

    ``ranks`` is the path of a rank file; by default the multilingual one in the folder
    named by the environment variable TOKENIZER_DIR.
    """
    content = Path(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).read_bytes()
    encoded = table(spark, folder, "documents").select("doc_id", byte_pairs.encode(F.col("text"), content).alias("ids"))
    back = encoded.withColumn("decoded", byte_pairs.decode(F.col("ids"), content))
    return back.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
