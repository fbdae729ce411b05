"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that the next stage
works on; the last one returns where every piece of text lies in the training sequences.
Stages keep the columns of the documents they get. ``n_chars`` follows changes of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.boilerplate import drop_repeated_lines
from meterline.llm.jobs import tokenizer_file
from meterline.llm.language import UNDETERMINED, identify_languages, learn_languages
from meterline.llm.near_duplicates import near_duplicates
from meterline.llm.packing import pack_documents
from meterline.llm.secrets import redact_secrets
from meterline.llm.steps import Steps

#: The share of its n-grams that a text must have in common with its language to stay. A text of
#: n characters may fall short of it by 1 / sqrt(n), which is about what chance takes off.
LEAST_SHARE = 0.2


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those in no language of the corpus."""
    packed = docs.select(F.struct("*").alias("doc"), "text")
    found = identify_languages(packed, learn_languages(docs))
    known = F.col("score") + 1 / F.sqrt(F.length("text")) >= LEAST_SHARE
    return found.where((F.col("lang_pred") != UNDETERMINED) & known).select("doc.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the lines that a source repeats on many of its pages."""
    return _recounted(drop_repeated_lines(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Every row is judged by its own text, also where ids are missing or repeated.
    """
    steps = Steps(docs, "distinct")
    sound = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty()
    row = F.col("doc_id") if sound else F.monotonically_increasing_id()
    rows = steps.keep_by("rows", docs.select(F.struct("*").alias("doc"), row.alias("row")), "row")
    found = near_duplicates(rows.select("row", "doc.text"), "row")
    kept = steps.keep("kept", found.where("kept").select(F.col("doc_id").alias("row")))
    return rows.join(kept.hint("shuffle_hash"), "row").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blank out passwords, keys and tokens."""
    return _recounted(redact_secrets(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", distinct_documents),
    ("secret removal", without_secrets),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written as Parquet before the next reads it."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    steps = Steps(docs, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = steps.keep(f"stage-{number}", stage(spark, docs, data_dir))
    return docs
