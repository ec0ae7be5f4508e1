"""Removing passages that an earlier document already has, word for word.

Documents are cut into chunks by their id. A chunk first sends out the hashes of its 13-word
windows, each once, and learns which of them occur in an earlier chunk. Runs of recurring windows
are the passages. Each chunk compiles its passages into an Aho-Corasick automaton over words and
streams its documents through it, which locates every occurrence in one pass.

Hashes travel packed, sorted and once per chunk, so a phrase found in every document costs no more
than any other and no task receives more than its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.common import WORD, mixed, table

WINDOW = 13
#: Characters of text in a chunk, and hashes in a bucket, on average.
CHUNK_CHARS, BUCKET_HASHES = 6_000_000, 2_000_000
#: Longer passages go into the automaton in pieces of so many windows, as it can't hold any depth.
PIECE = 1000
#: Code points from here on can't stand for words, as they are no characters.
_SURROGATES, _AFTER = 0xD800, 0xE000
#: So many words can each have a character of their own.
CHARACTERS = 0x110000 - (_AFTER - _SURROGATES)


class _Codes(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


class _Chunk:
    """The documents of one chunk by id, and the windows in them."""

    def __init__(self, ids: list, texts: list[str | None], window: int):
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
        self.ids, self.words = [ids[i] for i in order], [WORD.findall(texts[i] or "") for i in order]
        # Rows that share an id are no earlier than each other.
        self.rank = np.cumsum([0, *(a != b for a, b in zip(self.ids, self.ids[1:], strict=False))])
        vocabulary = _Codes()
        self.codes = [np.fromiter(map(vocabulary.__getitem__, w), np.uint32, len(w)) for w in self.words]
        word_hash = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
        sizes = np.array([len(w) for w in self.words], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        each = word_hash[np.concatenate([*self.codes, np.zeros(0, np.uint32)])]
        n = max(0, len(each) - window + 1)
        rolled = np.zeros(n, np.uint64)
        for i in range(window):
            rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + each[i : i + n]
        doc = np.repeat(np.arange(len(sizes)), sizes)[:n]
        self.at = np.flatnonzero(np.arange(n) + window <= (self.starts + sizes)[doc])
        self.doc = doc[self.at]
        self.hashes, self.first, self.which = np.unique(mixed(rolled[self.at]), return_index=True, return_inverse=True)

    def buckets(self, bits: int) -> np.ndarray:
        """Where each bucket begins and ends in the sorted hashes; buckets go by the leading bits."""
        edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else []
        return np.concatenate([[0], np.searchsorted(self.hashes, edges), [len(self.hashes)]]).astype(np.int64)


def _letters(codes: np.ndarray) -> str:
    """One character per word, as the automaton reads strings."""
    shifted = codes + np.where(codes >= _SURROGATES, _AFTER - _SURROGATES, 0).astype(np.uint32)
    return shifted.astype("<u4").tobytes().decode("utf-32-le")


def _covered(chunk: _Chunk, earlier: np.ndarray, window: int) -> list[np.ndarray]:
    """Per document, which words lie in a passage that an earlier document has.

    ``earlier`` tells for each distinct window whether an earlier chunk has it.
    """
    since = np.where(earlier, -1, chunk.rank[chunk.doc[chunk.first]])[chunk.which]
    recurring = np.flatnonzero(since < chunk.rank[chunk.doc])
    breaks = np.flatnonzero((np.diff(chunk.at[recurring]) != 1) | (np.diff(chunk.doc[recurring]) != 0)) + 1
    if max((int(c.max()) for c in chunk.codes if len(c)), default=0) < CHARACTERS:
        passages, letters = ahocorasick.Automaton(), [_letters(c) for c in chunk.codes]
    else:
        # Tuples of numbers have no such limit, but take more time and memory than strings.
        passages = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        letters = [tuple(c.tolist()) for c in chunk.codes]
    runs = np.split(recurring, breaks) if len(recurring) else []
    for run in (r[at : at + PIECE] for r in runs for at in range(0, len(r), PIECE)):
        doc = chunk.doc[run[0]]
        start = int(chunk.at[run[0]] - chunk.starts[doc])
        passage = letters[doc][start : start + len(run) + window - 1]
        # The passage counts in documents after all of its windows have been seen.
        passages.add_word(passage, (len(passage), int(since[run].max())))
    if len(passages):
        passages.make_automaton()
    out = []
    for text, rank in zip(letters, chunk.rank, strict=True):
        change = np.zeros(len(text) + 1, np.int64)
        if len(passages):
            for end, (length, last) in passages.iter(text):
                if last < rank:
                    change[end + 1 - length] += 1
                    change[end + 1] -= 1
        out.append(np.cumsum(change[:-1]) > 0)
    return out


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document without the words in windows that also start in a document with a smaller id.

    Returns ``id``, ``n_words``, ``n_removed`` and ``kept``, the words left joined by one space.
    Windows are compared in the texts as given. A null text has no words. A null id counts as the
    largest, and rows that share an id don't affect each other. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = 1 + total // CHUNK_CHARS
    bits = (total // 6 // BUCKET_HASHES).bit_length()
    quantiles = docs.agg(F.percentile_approx("id", [i / chunks for i in range(1, chunks)] or [0.5], 100 * chunks)).first()[0]
    edges = [-float("inf"), *sorted({float(q) for q in quantiles or [0]}), float("inf")]
    cut = Bucketizer(splits=edges, inputCol="number", outputCol="chunk", handleInvalid="keep")
    numbered = cut.transform(docs.withColumn("number", F.col("id").cast("double")))
    # Both uses below read the same shuffled documents.
    dealt = numbered.select(F.col("chunk").cast("int").alias("chunk"), "id", "text").repartition(chunks, "chunk")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, tuple[list, list]] = {}
        for batch in batches:
            for number, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, texts = rows.setdefault(number, ([], []))
                ids.append(key)
                texts.append(text)
        while rows:
            number, (ids, texts) = rows.popitem()
            chunk = _Chunk(ids, texts, window)
            edges = chunk.buckets(bits)
            for bucket, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                if b > a:
                    # Byte by byte: the leading bytes of sorted hashes are alike and compress well.
                    packed = chunk.hashes[a:b].view(np.uint8).reshape(-1, 8).T.tobytes()
                    yield pa.RecordBatch.from_pydict(
                        {"bucket": pa.array([bucket], pa.int32()), "chunk": pa.array([number], pa.int32()), "hashes": [packed]}
                    )

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(bucket: int, parts: list[tuple[int, bytes]]) -> pa.RecordBatch:
            arrays = [np.frombuffer(p, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for _, p in parts]
            every = np.concatenate(arrays)
            order = np.argsort(every, kind="stable")
            again = np.zeros(len(every), bool)
            again[order[1:]] = every[order[1:]] == every[order[:-1]]
            flags = np.split(again, np.cumsum([len(a) for a in arrays])[:-1])
            return pa.RecordBatch.from_pydict(
                {
                    "chunk": pa.array([c for c, _ in parts], pa.int32()), "bucket": pa.array([bucket] * len(parts), pa.int32()),
                    "earlier": pa.array([np.packbits(f).tobytes() for f in flags], pa.binary()),
                }
            )

        current, parts = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != current and parts:
                    yield answer(current, parts)
                    parts = []
                current = row["bucket"]
                parts.append((row["chunk"], row["hashes"]))
        if parts:
            yield answer(current, parts)

    id_type = docs.schema["id"].dataType.simpleString()

    def clean(documents: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(documents["id"].to_pylist(), documents["text"].to_pylist(), window)
        edges, earlier = chunk.buckets(bits), np.zeros(len(chunk.hashes), bool)
        for row in answers.to_pylist():
            a, b = edges[row["bucket"]], edges[row["bucket"] + 1]
            earlier[a:b] = np.unpackbits(np.frombuffer(row["earlier"], np.uint8), count=b - a)
        covered = _covered(chunk, earlier, window)
        kept = [" ".join([w for w, c in zip(words, gone.tolist(), strict=True) if not c]) if gone.any() else " ".join(words)
                for words, gone in zip(chunk.words, covered, strict=True)]
        return pa.table(
            {
                "id": pa.array(chunk.ids, documents["id"].type), "n_words": pa.array([len(w) for w in chunk.words], pa.int64()),
                "n_removed": pa.array([int(c.sum()) for c in covered], pa.int64()), "kept": pa.array(kept, pa.string()),
            }
        )

    packed = dealt.mapInArrow(hashes, "bucket int, chunk int, hashes binary")
    answers = (
        packed.repartitionById(1 << bits, "bucket").sortWithinPartitions("bucket", "chunk")
        .mapInArrow(seen, "chunk int, bucket int, earlier binary")
    )
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        clean, f"id {id_type}, n_words long, n_removed long, kept string"
    )


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document an earlier one already has, and a digest of what is left."""
    found = remove_repeated_passages(table(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
