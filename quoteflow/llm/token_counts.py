"""Counting the tokens of texts without encoding every text.

A byte-level tokenizer never merges across white space, so a text's tokens are those of its
pre-tokens: runs of visible characters with the space before them, and other white space. Texts share
most of them. Each distinct pre-token is encoded once; a document's count is the sum over its
pre-tokens, each taken as often as it occurs.

The frequent pre-tokens, of which there can only be so many, are sent to all executors. What a
document has beside them meets its counts in a shuffle in which no key is frequent.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.common import kept, stored, table, with_findings
from quoteflow.llm.tokens import tokenizer_text

#: A pre-token is frequent from this share of all (document, pre-token) pairs on, so at most this many are.
FREQUENT = 1_000_000
#: Pre-tokens that a task holds while it looks for different ones.
HELD = 400_000
#: Unicode's white space, as the tokenizer's own pattern takes it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class PreTokenizer:
    """Cuts texts where the tokenizer never merges; special strings in a text are pieces of their own."""

    def __init__(self, tokenizer_json: str):
        special = [re.escape(t["content"]) for t in json.loads(tokenizer_json).get("added_tokens", [])]
        self._special = re.compile(f"({'|'.join(special)})") if special else None

    def frequencies(self, text: str | None) -> Counter[str]:
        if not text:
            return Counter()
        if not self._special or not self._special.search(text):
            return Counter(PRE_TOKEN.findall(text))
        found: Counter[str] = Counter()
        for i, part in enumerate(self._special.split(text)):
            found.update([part] if i % 2 else PRE_TOKEN.findall(part))
        return found


def piece_counts(pre_tokens: DataFrame, tokenizer_json: str) -> DataFrame:
    """``pre_tokens`` (token, documents) with ``pieces``, the number of tokens each one becomes."""
    shared = pre_tokens.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = kept("token counts", shared.value, lambda: Tokenizer.from_str(shared.value))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(batch.column("token").to_pylist(), add_special_tokens=False)
            yield batch.append_column("pieces", pa.array([len(e) for e in encoded], pa.int64()))

    return pre_tokens.mapInArrow(count, "token string, documents long, pieces long")


def count_tokens(
    docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id``, ``n_bytes`` (in UTF-8) and ``n_tokens`` of each document's whole text.

    ``tokenizer_json`` is a byte-level tokenizer of the tokenizers library. A null or empty text has
    no tokens. Null and repeated ids are allowed: every row is counted on its own. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many documents of this task each pre-token is, a bounded number of them at a time."""
        pre, found = PreTokenizer(shared.value), Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"token": pa.array(found.keys(), pa.string()), "documents": pa.array(found.values(), pa.int64())}
            )

        for batch in batches:
            for text in batch.column(0):
                found.update(pre.frequencies(text.as_py()).keys())
                if len(found) > HELD:
                    yield rows()
                    found.clear()
        yield rows()

    parts = docs.select("text").mapInArrow(distinct, "token string, documents long")
    pieces = stored(piece_counts(parts.groupBy("token").agg(F.sum("documents").alias("documents")), tokenizer_json), "pieces")
    pairs = pieces.agg(F.sum("documents")).first()[0] or 0
    frequent = F.col("documents") * FREQUENT >= pairs
    common = spark.sparkContext.broadcast({r["token"]: r["pieces"] for r in pieces.where(frequent).toLocalIterator()})
    key = uuid.uuid4().hex

    def prepare():
        pre, known = PreTokenizer(shared.value), kept("frequent pre-tokens", key, lambda: common.value)

        def find(texts: list[str | None]) -> list:
            sums, rest, times = [], [], []
            for text in texts:
                found = pre.frequencies(text)
                rare = [t for t in found if t not in known]
                rest.append(rare)
                times.append([found.pop(t) for t in rare])
                sums.append(sum(known[t] * n for t, n in found.items()))
            return [sums, rest, times]

        return find

    found = with_findings(docs, "text", prepare, "known long, rest array<string>, times array<int>")
    counted = stored(
        found.select(
            F.monotonically_increasing_id().alias("row"), "row.id", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
            "known", F.arrays_zip(F.col("rest").alias("token"), F.col("times").alias("times")).alias("rest"),
        ),
        "counted",
    )
    rest = counted.select("row", F.inline("rest")).join(pieces.where(~frequent).select("token", "pieces"), "token")
    sums = rest.groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("others"))
    return counted.join(sums, "row", "left").select(
        "id", "n_bytes", (F.col("known") + F.coalesce("others", F.lit(0))).alias("n_tokens")
    )


def document_token_counts(spark: SparkSession, source_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    found = count_tokens(table(spark, source_dir, "documents"), tokenizer_text("byte_bpe_50k.json"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
