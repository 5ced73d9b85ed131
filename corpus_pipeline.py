"""Prepare a document table for language-model training, stage by stage.

Every stage takes the session, the documents its predecessor kept and the folder of
the source tables.  All but the last return documents with their columns unchanged;
the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import byte_bpe, contamination, language_id, near_duplicates, sanitize
from courtside.llm.storage import stored


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents under column names that no operator adds itself, and these names."""
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), names


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; the others' ``lang`` is the prediction."""
    own, names = numbered(docs)
    found = language_id.identify_language(own, language_id.train(docs), text_col=names["text"])
    return found.where(~F.col("rejected")).select(
        *[F.col("lang_pred" if c == "lang" else names[c]).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Of rows that repeat an id and its text one stays; rows without an id all stay.
    """
    kept = near_duplicates.near_duplicate_groups(docs).where("doc_id = group_id").select("doc_id")
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    own, names = numbered(docs)
    hits = contamination.benchmark_hits(own, benchmark, text_col=names["text"])
    return hits.where("size(benchmark_hits.spans) = 0").select(*[F.col(names[c]).alias(c) for c in docs.columns])


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Generalise personal data and remove the words that would give it away."""
    clean = sanitize.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_and_decode(docs, ranks)


STAGES = [
    ("language", keep_identified_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("contamination", drop_contaminated),
    ("personal data", remove_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each written to the shared folder before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
