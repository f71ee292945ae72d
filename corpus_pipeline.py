"""A corpus of documents made ready for training, in five stages.

Documents without a clear language go, one of each group of near copies stays,
passages that repeat anywhere go, personal data gets surrogates, and what is
left is packed into sequences. Each stage is written before the next reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.jaccard_join import join_documents
from aerolith.llm.language_id import identify, learn_dictionaries
from aerolith.llm.packing import pack_documents
from aerolith.llm.queries import tokenizer_file
from aerolith.llm.repeats import remove_repeats
from aerolith.llm.surrogates import replace_entities, session_key
from aerolith.session import run_dir


def keep_clear_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose language can't be told, texts without letters and
    nulls included. Languages are learned from the labels in the documents."""
    found = identify(F.col("text"), learn_dictionaries(docs))
    return docs.withColumn("_found", found).filter("_found.accepted").drop("_found")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each group that shares at least 80 % of its
    runs of five words. Texts without words are like no other."""
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = join_documents(rows, percent=80, words=5, doc_id="_row")
    others = groups.filter("component_id != _row").select("_row")
    return rows.join(others.hint("shuffle_hash"), "_row", "left_anti").drop("_row")


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replaces the text and its length."""
    return docs.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages of 200 bytes that stand anywhere else. A character that a
    cut runs through goes as a whole. Null and empty texts stay as they are."""
    left, broken, own = F.col("kept").cast("string"), F.lit("\ufffd"), F.lit("\ufdd0\ufdd1")
    # Replacement characters that a text has of its own step aside while cut characters turn into some.
    mended = F.replace(F.make_valid_utf8(F.replace(left, broken, own)), broken, F.lit(""))
    whole = F.when(F.is_valid_utf8(left), left).otherwise(F.replace(mended, own, broken))
    found = remove_repeats(docs, length=200)
    return with_text(found, F.coalesce(whole, "text")).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Puts surrogates in place of personal data; null texts stay null."""
    return with_text(docs, replace_entities(F.col("text"), session_key(spark))["text"])


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of training sequences with their token ids. A document without
    text is its end mark alone."""
    return pack_documents(docs, tokenizer_file())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("language", keep_clear_languages),
    ("near copies", keep_one_of_similar),
    ("repeated passages", drop_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents in ``root``."""
    docs, where = spark.read.parquet(f"{root}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{where}/{number}")
        docs = spark.read.parquet(f"{where}/{number}")
    return docs
