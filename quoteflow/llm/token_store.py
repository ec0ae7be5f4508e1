"""A store of token ids in which any short document can be read without its neighbours.

Each document's ids are compressed on their own with Zstandard. Short texts compress poorly alone,
so all share one dictionary, trained on the ids of short documents. The store is a Parquet table
that any Spark reader can open, with one row per block of consecutive documents: the compressed
documents end to end, the index of where each ends, and the dictionary's hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.llm.common import sampled_texts, table
from quoteflow.llm.tokens import encoder, tokenizer_text
from quoteflow.workspace import new_run_dir

DICTIONARY_BYTES = 64 * 1024
#: The dictionary is trained on this many documents of at most this many characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 1500, 4000
BLOCK_BYTES = 1_000_000


def _trained(samples: list[bytes]) -> bytes:
    """A dictionary for the samples; if they are too few or too alike to train on, their bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the ids of all documents to ``path``, in ascending order of ``id_column``.

    A document is its text's ids and ``end_id``; a null or empty text is ``end_id`` alone. A null
    id sorts first, and rows that repeat an id are separate documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    short = docs.where(F.length("text").between(1, SAMPLE_CHARS))
    enc = encoder(tokenizer_json)
    dictionary = _trained(enc.encode(sampled_texts(short, SAMPLE_DOCUMENTS)))
    digest = hashlib.sha256(dictionary).hexdigest()
    shared = spark.sparkContext.broadcast((tokenizer_json, dictionary))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_json, data = shared.value
        enc, press = encoder(text_json), zstandard.ZstdCompressor(dict_data=_dictionary(data))
        end, shard, before = enc.id_bytes(end_id), TaskContext.get().partitionId(), 0
        ids, frames, sizes = [], [], []

        def block() -> pa.RecordBatch:
            nonlocal before, ids, frames, sizes
            row = {
                "shard": shard, "tokens_before": before, "tokens": sum(sizes), "id_width": enc.width,
                "dictionary_sha256": digest, "first_id": ids[0], "last_id": ids[-1], "ids": ids, "token_counts": sizes,
                "frame_ends": np.cumsum([len(f) for f in frames]).tolist(), "frames": b"".join(frames),
            }
            before += row["tokens"]
            ids, frames, sizes = [], [], []
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        arrow = None
        for batch in batches:
            arrow = arrow or _block_arrow(batch.column(0).type)
            keys = batch.column(0).to_pylist()
            for at in range(0, len(keys), 500):
                texts = batch.column(1).slice(at, 500).to_pylist()
                for key, found in zip(keys[at : at + 500], enc.encode(texts), strict=True):
                    ids.append(key)
                    sizes.append(len(found) // enc.width + 1)
                    frames.append(press.compress(found + end))
                if sum(map(len, frames)) >= BLOCK_BYTES:
                    yield block()
        if ids:
            yield block()

    ordered = docs.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(blocks, _block_schema(docs.schema["id"].dataType)).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(digest, bytearray(dictionary))], "sha256 string, data binary").coalesce(
        1
    ).write.parquet(f"{path}/dictionary")


def _block_schema(id_type: T.DataType) -> str:
    return (
        "shard int, tokens_before long, tokens long, id_width int, dictionary_sha256 string, "
        f"first_id {id_type.simpleString()}, last_id {id_type.simpleString()}, ids array<{id_type.simpleString()}>, token_counts array<long>, frame_ends array<long>, "
        "frames binary"
    )


def _block_arrow(id_type: pa.DataType) -> pa.Schema:
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.string(), id_type, id_type]
    kinds += [pa.list_(id_type), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    names = [field.split(" ")[0] for field in _block_schema(T.LongType()).split(", ")]
    return pa.schema(list(zip(names, kinds, strict=True)))


def read_token_store(spark: SparkSession, path: str, only: list | None = None) -> DataFrame:
    """One row per stored document: ``id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit ids).

    With ``only``, a list of ids, just these documents are read: blocks without them are skipped by
    their first and last id, and of the others only the documents' own bytes are decompressed.
    """
    stored = spark.read.parquet(f"{path}/blocks")
    wanted = None if only is None else frozenset(only)
    dictionaries = {r["sha256"]: bytes(r["data"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    shared = spark.sparkContext.broadcast(dictionaries)
    id_type = stored.schema["ids"].dataType.elementType
    # One row per task that wrote the store, so this is small enough to send everywhere.
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored.groupBy("shard").agg(F.sum("tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("shard_start")
    )
    names = ["id", "start", "n_tokens", "tokens"]
    schema = f"id {id_type.simpleString()}, start long, n_tokens long, tokens binary"

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {
            name: zstandard.ZstdDecompressor(dict_data=_dictionary(data))
            for name, data in shared.value.items()
        }
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names if n != "ids"}
                reader, kind = readers[row["dictionary_sha256"]], f"<u{row['id_width']}"
                ends, ids = row["frame_ends"], batch.column("ids")[i].values
                chosen = range(len(ends)) if wanted is None else [k for k, x in enumerate(ids.to_pylist()) if x in wanted]
                found = [
                    np.frombuffer(reader.decompress(row["frames"][ends[k - 1] if k else 0 : ends[k]]), dtype=kind)
                    for k in chosen
                ]
                at = np.array(chosen, np.int64)
                sizes = np.array(row["token_counts"], np.int64)
                starts = row["shard_start"] + row["tokens_before"] + np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(at)), pa.array(starts[at]), pa.array(sizes[at]),
                     pa.array([x.astype("<u4").tobytes() for x in found], pa.binary())],
                    names=names,
                )

    if wanted is not None:
        near = [F.col("first_id").isNull() | ((F.col("first_id") <= x) & (F.col("last_id") >= x)) for x in wanted]
        stored = stored.where(reduce(or_, near, F.lit(False)))
    return stored.join(F.broadcast(shards), "shard").mapInArrow(documents, schema)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to a token store and report, from the store, each one's place and checksum."""
    path = new_run_dir(spark, "token_store")
    write_token_store(
        table(spark, source_dir, "documents"), path, tokenizer_text("byte_bpe_50k.json"), end_id=0
    )
    return read_token_store(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )
