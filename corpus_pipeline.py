"""From raw documents to packed training sequences, in stages that each read what the one before has written.

Each stage takes the session, the documents that are left and the folder of
tables, and returns a DataFrame; all but the last return documents with the
columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.llm import exact_dedup, near_join, packing, quality, secrets
from hydrant.session import stored
from hydrant.sources.tables import read_table


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` does not have."""
    while name in docs.columns:
        name += "_"
    return name


def _only(docs: DataFrame, kept: DataFrame, digest: Column) -> DataFrame:
    """The documents listed in ``kept`` by ``doc_id`` and ``digest``, each once."""
    key = _unused(docs, "kept_digest")
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("of_kept")).distinct()
    marked = docs.withColumn(key, digest)
    found = marked.join(kept, marked["doc_id"].eqNullSafe(kept["kept_id"]) & (marked[key] == kept["of_kept"]), "left_semi")
    return found.dropDuplicates(["doc_id", key]).drop(key)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject; null and empty texts are scored like any other."""
    score = _unused(docs, "score")
    model = quality.fit_on(docs, read_table(spark, folder, "labels"))
    return quality.with_score(docs, model, score_col=score).where(F.col(score) >= quality.THRESHOLD).drop(score)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, that with the smallest id; null texts equal empty ones."""
    kept = exact_dedup.duplicate_texts(docs).where("kept")
    return _only(docs, kept, F.unhex(F.sha2(exact_dedup.folded_text(F.col("text")).cast("binary"), 256)))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    kept = near_join.near_duplicates(docs).where("kept")
    return _only(docs, kept, near_join.text_digest(F.col("text")))


def redacted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with ``<secret>`` in place of every secret; a column ``n_chars`` follows the new length."""
    spans = _unused(docs, "secrets")
    return secrets.redact(secrets.with_secrets(docs, secrets.fit_on(docs), spans_col=spans), spans)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of documents that make up full training sequences, with their token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("secrets", redacted_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result to the shared folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
