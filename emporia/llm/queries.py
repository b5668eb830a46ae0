"""One job per operator over the tables of a folder: (spark, folder) -> DataFrame.

Each job applies its operator to the whole table and returns a compact result:
counts, scores, places and digests instead of full texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import (
    alignment, approximate_search, bpe, exact_search, filter_audit, packing, quality, secret_scan, simhash, substrings, token_files,
    toxicity,
)
from emporia.llm.texts import work_folder
from emporia.llm.vocabulary import read_vocabulary

#: Vocabulary file in the folder that TOKENIZER_DIR names.
VOCABULARY_FILE = "byte_bpe_50k.json"
#: Model file of the second tokenizer, in the same folder.
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def _vocabulary(name: str = VOCABULARY_FILE) -> bytes:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    coded = bpe.encode_and_decode(_table(spark, folder, "documents"), _vocabulary())
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the token files, their number and checksum, read back from the files."""
    path = work_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), _vocabulary(), path)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _vocabulary(), capacity=2048)


def _scored(spark: SparkSession, folder: str, score, label: str, folds: int, held: int) -> DataFrame:
    """Scores by a classifier that learns from all labelled rows but one fold by the checksum of their id."""
    fold = F.crc32(F.col("doc_id").cast("string")) % folds == held
    labels = _table(spark, folder, "labels").where(~fold).select("doc_id", F.col(label).alias("label"))
    scores = score(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from three quarters of the labels."""
    return _scored(spark, folder, toxicity.score_toxicity, "toxic", 4, 2)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality, learned from four fifths of the labels."""
    return _scored(spark, folder, quality.score_quality, "quality", 5, 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest document id in its group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=3)


def _searched(spark: SparkSession, folder: str, find, component: str, score: str) -> DataFrame:
    """The 20 best of all embeddings for every twentieth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.expr(f"transform(embedding, x -> {component})").alias("vector"))
    found = find(vectors.where("vec_id % 20 = 0"), vectors, 20)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast(score).alias("score"))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate nearest neighbours by inner product of every twentieth embedding."""
    return _searched(spark, folder, approximate_search.nearest, "double(x)", "double")


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Exact best matches by integer inner product of every twentieth embedding, in steps of 1/64."""
    return _searched(spark, folder, exact_search.top_k, "case when abs(double(x)) < double('inf') then double(floor(64 * double(x))) end", "long")


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the windows of 35 words that occur elsewhere: counts, and what stays."""
    kept = substrings.drop_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"), window=35, respace=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def filter_interaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes, by language, in every order in which they can be applied."""
    return filter_audit.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are."""
    aligned = alignment.align_tokens(_table(spark, folder, "documents"), _vocabulary(), _vocabulary(PIECE_MODEL_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return alignment.with_link_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of the common kinds, a digest of their places, and all places."""
    common = ("assign", "access", "hex")
    of_kinds = lambda *kinds: F.filter("spans", lambda x: x.kind.isin(*kinds))
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in common]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*common)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
