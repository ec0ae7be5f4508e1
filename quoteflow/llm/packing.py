"""Packing documents into training sequences of a fixed length with almost no padding.

Documents longer than a sequence are cut into full sequences and a tail. Tails are combined by
minimum bin slack: starting from the longest tail left, a subset-sum over the lengths left, held
as a bitset, finds the lengths that come closest to the sequence's end, and tracing back tells how
many tails of each length to take. A combination that fills its sequence is used as often as the
tails last. Tails with no such partners are laid end to end and cut where a sequence is full.

Every task packs its own documents, a bounded number of tokens at a time, so nothing is shuffled
and no length, however common, meets in one place.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.llm.common import table
from quoteflow.llm.tokens import encoder, tokenizer_text

WINDOW = 4096
#: Tokens that a task holds while it packs them.
BLOCK_TOKENS = 2_000_000
#: Sequence ids of one task; tasks count from multiples of it.
SEQUENCES_PER_TASK = 1 << 38
#: Pieces that are handed over at a time.
PIECES_AT_ONCE = 500


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``capacity`` from below.

    ``counts`` says how many there are of each length. Bit n of ``reach`` says whether some of
    the lengths seen so far sum up to n.
    """
    keep = (1 << (capacity + 1)) - 1
    reach, trail = 1, []
    for length in sorted((n for n in counts if 0 < n <= capacity), reverse=True):
        trail.append((length, reach))
        left, step = min(counts[length], capacity // length), 1
        while left:
            step = min(step, left)
            reach |= (reach << (length * step)) & keep
            left, step = left - step, step * 2
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(trail):
        n = 0
        while not before >> total & 1:
            total, n = total - length, n + 1
        if n:
            taken[length] = n
    return taken


def full_windows(lengths: list[int], window: int) -> tuple[list[list[int]], list[int]]:
    """Groups of positions in ``lengths`` that fill a window exactly, and the positions left."""
    waiting: dict[int, list[int]] = defaultdict(list)
    for position, length in enumerate(lengths):
        waiting[length].append(position)
    counts = {length: len(found) for length, found in waiting.items()}
    groups, rest = [], []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        taken = Counter(closest_fill(counts, window - longest))
        counts[longest] += 1
        taken[longest] += 1
        if sum(n * k for n, k in taken.items()) < window:
            rest += waiting.pop(longest)
            del counts[longest]
            continue
        for _ in range(min(counts[n] // k for n, k in taken.items())):
            groups.append([waiting[n].pop() for n, k in taken.items() for _ in range(k)])
        for n in taken:
            counts[n] = len(waiting[n])
            if not counts[n]:
                del counts[n]
    return groups, rest


class _Packer:
    """Cuts one task's documents into pieces and gives each piece its place."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.tails: list[tuple] = []  # (id, start, ids, tokens of the document)
        self.out: list[tuple] = []

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.out.append((doc, start, len(ids), total, self.sequence, offset, ids))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) // self.window * self.window
        for start in range(0, whole, self.window):
            self._place([(doc, start, ids[start : start + self.window], len(ids))])
        if whole < len(ids):
            self.tails.append((doc, whole, ids[whole:], len(ids)))

    def pack(self, last: bool) -> None:
        """Place all tails but what is left over for the next block; ``last``: place that too.

        The very end is cut into lengths that are powers of two, which need no padding.
        """
        groups, rest = full_windows([len(t[2]) for t in self.tails], self.window)
        for group in groups:
            self._place([self.tails[i] for i in group])
        queue = [self.tails[i] for i in rest][::-1]
        left = sum(len(t[2]) for t in queue)
        while left >= self.window or (last and left):
            size = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            pieces, room = [], size
            while room:
                doc, start, ids, total = queue.pop()
                pieces.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    queue.append((doc, start + room, ids[room:], total))
                room -= len(pieces[-1][2])
            self._place(pieces)
            left -= size
        self.tails = queue


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """All documents as pieces of sequences of at most ``window`` tokens.

    A document is its text's token ids and ``end_id``; a null or empty text is ``end_id`` alone.
    One row per piece: the document's id, ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (tokens of the sequence before it) and
    ``ids`` (little-endian unsigned 32-bit). Every token lies in exactly one piece. Rows that
    repeat an id are separate documents. Other columns are ignored; no rows give no pieces.
    """
    schema = T.StructType(
        [T.StructField(id_column, docs.schema[id_column].dataType)]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("ids", T.BinaryType())]
    )
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(shared.value)
        end, kind = enc.id_bytes(end_id), f"<u{enc.width}"
        packer = _Packer(window, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        held, names = 0, schema.fieldNames()

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            packer.pack(last)
            pieces, packer.out = packer.out, []
            kinds = [id_type, *[pa.int64()] * 5]
            for at in range(0, len(pieces), PIECES_AT_ONCE):
                *columns, ids = zip(*pieces[at : at + PIECES_AT_ONCE], strict=True)
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                arrays.append(pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(arrays, names=names)

        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            keys = batch.column(0).to_pylist()
            for at in range(0, len(keys), 500):
                texts = batch.column(1).slice(at, 500).to_pylist()
                for key, ids in zip(keys[at : at + 500], enc.encode(texts), strict=True):
                    tokens = np.frombuffer(ids + end, dtype=kind)
                    packer.add(key, tokens)
                    held += len(tokens)
                if held >= BLOCK_TOKENS:
                    yield from packed(last=False)
                    held = 0
        if id_type is not None:
            yield from packed(last=True)

    return docs.select(id_column, text_column).mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces of all documents packed into 4096-token sequences, with a checksum of each."""
    pieces = pack_documents(table(spark, source_dir, "documents"), tokenizer_text("word_bpe_49k.json"), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
