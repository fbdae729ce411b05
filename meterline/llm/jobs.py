"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Tokenizer files are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import boilerplate, close_vectors, hamming, language, near_duplicates, nearest, negatives, packing, pieces, runs, secrets, toxicity, warc
from meterline.sources.tables import read_table

CAPTURED = "2024-01-01T00:00:00Z"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(id_column: str, folds: int) -> Column:
    """A stable fold number from the id's digits."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list what the archives hold: size, digest, response or revisit."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), date=CAPTURED)
    columns = [F.col("record_id").try_cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").try_cast("bigint").alias("refers_to"), "url"]
    return warc.read_archives(archives, with_payload=False).select(*columns)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return nearest.nearest_vectors(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats, and how many lines went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.drop_repeated_lines(docs, dropped_column="lines_dropped")


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest sign codes, exactly, for every fiftieth vector."""
    codes = read_table(spark, data_dir, "embeddings").select("vec_id", F.expr(hamming.sign_codes("embedding")).alias("code"))
    return hamming.nearest_codes(codes, "vec_id % 50 = 0")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, and whether they decode to its text again."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), model, decoded="decoded")
    return encoded.select("doc_id", "ids", F.col("decoded").eqNullSafe(F.col("text")).alias("same_text"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known formats, and all spans as text."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    counts = [F.expr(f"size(filter(secrets, s -> s.kind = '{k}'))").cast("bigint").alias(f"n_{k}") for k in secrets.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs, read_table(spark, data_dir, "labels").where(_fold("doc_id", 4) != 2))
    return toxicity.score_toxicity(docs, model).select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(_fold("doc_id", 5) != 0))
    return language.identify_languages(docs.drop("lang"), model).select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def repeated_words(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the run that repeats most often, and
    digests of all runs and of the text without the repeats.

    The first of the runs with the largest length over period is shown; without runs it is null.
    """
    found = runs.periodic_runs(docs.select("doc_id", "text")).select("doc_id", "repetition.*")
    more = "best is null or run.length * best.period > best.length * run.period"
    best = F.expr(f"aggregate(runs, cast(null as struct<start:bigint,length:bigint,period:bigint>), (best, run) -> if({more}, run, best))")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def training_negatives(vectors: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five nearest rows of its label to every fiftieth vector."""
    return negatives.hard_negatives(vectors, "vec_id % 50 = 0")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's number of near copies with its label, their group and the one to keep."""
    return close_vectors.close_vectors(read_table(spark, data_dir, "embeddings"))
