"""The corpus operators applied to a folder of tables, one function each.

Every function takes the session and a folder with ``documents.parquet`` (and
``benchmark`` or ``labels`` where it says so) and returns one row per document,
with digests in place of texts and id lists.  The tokenizer vocabularies are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from courtside.llm import (byte_bpe, contamination, language_id, language_model, licenses, near_duplicates,
                           piece_encoding, quality, repeated_spans, sanitize, token_files,
                           vector_codes)
from courtside.llm.words import in_fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a recurrent language model and under word counts,
    learned from six sevenths of the documents."""
    docs = _table(spark, folder, "documents")
    held_out = in_fold("doc_id", 7, 2)
    return language_model.score_documents(docs, ~held_out).select(
        "doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether to keep it, calibrated on ``labels``."""
    docs = _table(spark, folder, "documents")
    forest = quality.fit(docs, _table(spark, folder, "labels"))
    return quality.judge_quality(docs, forest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "path_length")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document declares."""
    places = F.col("places.word")
    return licenses.scan_licenses(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and describe what they hold."""
    index = token_files.write_token_files(_table(spark, folder, "documents"),
                                          _tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(index).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat passages of ``benchmark``."""
    hits = contamination.benchmark_hits(_table(spark, folder, "documents"),
                                        _table(spark, folder, "benchmark"))
    hit = F.aggregate("benchmark_hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return hits.select(
        "doc_id", "benchmark_hits.n_words", hit.alias("n_hit"),
        F.size("benchmark_hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_hits.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = language_id.train(docs.where(~held_out))
    return language_id.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def _listed(spans: Column) -> Column:
    """kind:start:end of every span, by start and then in the order of the kinds."""
    kinds = F.array(*map(F.lit, sanitize.KINDS))
    ranked = F.transform(spans, lambda s: F.struct(
        s["start"], F.array_position(kinds, s["kind"]).alias("rank"),
        F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("shown")))
    return F.array_join(F.transform(F.array_sort(ranked), lambda s: s["shown"]), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document and the words that give it away."""
    spans = sanitize.find_disclosures(_table(spark, folder, "documents"))
    named = F.filter("found", lambda s: s["kind"].isin("email", "ip", "card", "phone"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, ("email", "ip", "card", "phone"))
    return spans.select("doc_id", *counts, F.sha2(_listed(named), 256).alias("base_sha256"),
                        _listed(F.concat("found", "terms")).alias("spans"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long passages that earlier documents hold."""
    return repeated_spans.remove_repeated_spans(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


@F.pandas_udf(StringType())
def _ids_digest(ids: pd.Series) -> pd.Series:
    return ids.map(lambda x: hashlib.sha256(",".join(map(str, x.tolist())).encode()).hexdigest())


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the multilingual byte-level vocabulary, and decoded."""
    coded = byte_bpe.encode_and_decode(_table(spark, folder, "documents"),
                                       _tokenizer("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        _ids_digest("ids").alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code of every vector of ``embeddings``, and what it loses."""
    codes, codebooks = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                        F.lit(codebooks and codebooks.digest()).cast("string").alias("codebooks_sha256"))


@F.pandas_udf(StringType())
def _binary_ids_digest(ids: pd.Series) -> pd.Series:
    return ids.map(lambda x: hashlib.sha256(x.astype("<u4").tobytes()).hexdigest())


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the sentencepiece vocabulary, and decoded."""
    pieces = piece_encoding.encode_pieces(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         _binary_ids_digest("ids").alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
