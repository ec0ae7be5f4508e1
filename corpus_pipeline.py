"""From raw documents to packed training sequences, one stored stage after the other.

Run it with ``run(spark, source_dir)``, where ``source_dir`` holds ``documents.parquet`` and
``benchmark.parquet``. Each stage is written to the session's shared folder before the next reads
it, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.common import stored, table
from quoteflow.llm.decontamination import contaminated
from quoteflow.llm.language import identify_languages, learn_languages
from quoteflow.llm.near_duplicates import near_duplicates
from quoteflow.llm.packing import pack_documents
from quoteflow.llm.personal_data import find_personal_data
from quoteflow.llm.tokens import tokenizer_text


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages the corpus is labelled with.

    Texts that are null or hold no letter are in no language and go as well.
    """
    return identify_languages(docs, learn_languages(docs)).where(~F.col("rejected")).select("row.*")


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``row`` with a ``key`` of its own, as ids may be missing or repeated.

    It is stored, so that the keys stay the same however often it is read.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "numbered")


def first_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, nulls last."""
    rows = numbered(docs)
    groups = near_duplicates(rows, id_column="key", text_column="row.text")
    ids = rows.select(F.col("key").alias("id"), "row.doc_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "id")
    first = groups.join(ids, "id").groupBy("component_id").agg(F.min_by("id", order).alias("key"))
    return rows.join(first, "key", "left_semi").select("row.*")


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    rows = numbered(docs)
    found = contaminated(rows, table(spark, source_dir, "benchmark"), id_column="key", text_column="row.text")
    return rows.join(found.select(F.col("id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets, and count characters anew."""
    found = find_personal_data(docs)
    columns = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    return found.select(*[columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents into 4096-token sequences; ``ids`` holds each piece's tokens."""
    return pack_documents(docs, tokenizer_text("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", first_of_each_group),
    ("benchmark decontamination", free_of_benchmarks),
    ("personal data removal", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the pieces of the packed sequences."""
    docs = table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), "corpus")
    return docs
