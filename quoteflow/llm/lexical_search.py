"""Ranked word search: the best documents for each query text, exactly.

A document is a vector with one impact for each query word it holds, so that a score is an inner
product. Vectors are ordered by length and cut into buckets. A query that already knows a score it has
to reach asks each bucket first whether its longest vector could reach it at all (Cauchy-Schwarz), then
which words a document must hold to get there, as the largest impact of every other word in the bucket
is known. The documents left are scored in whole numbers.

Queries come in batches of bounded size, and each batch is brought to the buckets, which stay where
they are. A first pass over every sixteenth bucket tells what the others have to beat.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.common import stored, table

#: Documents per bucket, and the share of buckets that are searched first.
BUCKET_ROWS, FIRST_SHARE = 4096, 16
#: Queries that are searched for together end with the one that brings their texts to this many characters.
BATCH_CHARS = 20_000_000

#: Terms are runs of ASCII letters and digits and all other characters above ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` with terms hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _counted(docs: DataFrame, vocabulary) -> DataFrame:
    """``id``, ``length`` (all terms) and the vocabulary's terms with their occurrences, for each document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(vocabulary.value)}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lengths, found, times = [], [], []
                for text in part.column("text"):
                    words = terms(text.as_py())
                    known = np.fromiter((number[w] for w in words if w in number), np.int32)
                    which, n = np.unique(known, return_counts=True)
                    lengths.append(len(words))
                    found.append(which)
                    times.append(n)
                columns = [part.column("id"), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "length", "terms", "times"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(count, f"id {kind}, length long, terms array<int>, times array<long>")


class _Bucket:
    """Documents by term: where each term's documents begin, which they are, and their impacts."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.terms, self.starts = np.frombuffer(row["terms"], np.int32), np.frombuffer(row["starts"], np.int64)
        self.docs, self.impacts = np.frombuffer(row["docs"], np.int32), np.frombuffer(row["impacts"], np.int64)
        self.largest = np.maximum.reduceat(self.impacts, self.starts[:-1]) if len(self.terms) else self.impacts
        self.norm = row["norm"]

    def search(self, query: np.ndarray, weights: np.ndarray, floor: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best documents here with at least ``floor``, in any order."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if math.sqrt(weights.sum()) * self.norm * (1 + 1e-9) < floor:
            return nothing
        at = np.searchsorted(self.terms, query)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == query[here]
        at, weights = at[here], weights[here]
        if not len(at):
            return nothing
        reach = weights * self.largest[at]
        order = np.argsort(-reach)
        at, weights, reach = at[order], weights[order], reach[order]
        # A document without any of the first ``needed`` terms can't reach the floor with the others.
        others = np.cumsum(reach[::-1])[::-1]
        needed = int((others >= floor).sum())
        held = np.zeros(len(self.ids), bool)
        for t in at[:needed]:
            held[self.docs[self.starts[t] : self.starts[t + 1]]] = True
        left = np.flatnonzero(held)
        if not len(left):
            return nothing
        scores = np.zeros(len(self.ids), np.int64)
        for t, weight in zip(at, weights, strict=True):
            a, b = self.starts[t], self.starts[t + 1]
            scores[self.docs[a:b]] += weight * self.impacts[a:b]
        scores = scores[left]
        good = scores >= floor
        ids, scores = self.ids[left[good]], scores[good]
        if len(ids) > k:
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def _bucketed(vectors: DataFrame) -> DataFrame:
    """``vectors`` (id, terms, impacts, norm) packed by falling norm; ``place`` numbers the buckets."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET_ROWS):
                part = batch.slice(at, BUCKET_ROWS)
                found = part.column("terms")
                docs = np.repeat(np.arange(part.num_rows, dtype=np.int32), np.diff(found.offsets.to_numpy()))
                term, impact = found.flatten().to_numpy(), part.column("impacts").flatten().to_numpy()
                order = np.argsort(term, kind="stable")
                distinct, starts = np.unique(term[order], return_index=True)
                row = {
                    "ids": part.column("id").to_numpy(), "terms": distinct.astype(np.int32), "starts": np.append(starts, len(term)).astype(np.int64),
                    "docs": docs[order], "impacts": impact[order],
                }
                row = {name: [values.tobytes()] for name, values in row.items()}
                yield pa.RecordBatch.from_pydict({**row, "norm": [part.column("norm")[0].as_py()]})

    ordered = vectors.repartitionByRange(F.desc("norm"), "id").sortWithinPartitions(F.desc("norm"), "id")
    packed = ordered.mapInArrow(pack, "ids binary, terms binary, starts binary, docs binary, impacts binary, norm double")
    return stored(packed.withColumn("place", F.monotonically_increasing_id()), "buckets")


def _searched(buckets: DataFrame, queries: list[tuple], floors: dict[int, int], k: int) -> DataFrame:
    """``query`` (its number), ``id`` and ``score`` of what each task finds, at most ``k`` a query."""
    shared = buckets.sparkSession.sparkContext.broadcast((queries, floors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, floors = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        floor = [floors.get(q, 1) for q in range(len(queries))]
        for batch in batches:
            for row in batch.to_pylist():
                bucket = _Bucket(row)
                for q, (query, weights) in enumerate(queries):
                    ids, scores = bucket.search(query, weights, floor[q], k)
                    if len(ids):
                        ids, scores = np.append(best[q][0], ids), np.append(best[q][1], scores)
                        first = np.lexsort((ids, -scores))[:k]
                        best[q] = ids[first], scores[first]
                        if len(first) == k:
                            floor[q] = int(best[q][1][-1])
        sizes = [len(ids) for ids, _ in best]
        columns = [np.repeat(np.arange(len(best)), sizes), *[np.concatenate([b[i] for b in best] or [[]]).astype(np.int64) for i in (0, 1)]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "id", "score"])

    return buckets.mapInArrow(search, "query long, id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _batch_results(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``query`` (place in ``texts``), ``rank``, ``id`` and ``score`` of the best documents of each text."""
    wanted = [sorted(set(terms(t))) for t in texts]
    vocabulary = sorted(set().union(*wanted))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    counted = stored(_counted(docs, shared), "terms")
    total = counted.where("length > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    # One row for each word of the queries, which were all sent to the executors before.
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([term_weight(total["documents"], holding.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    number = {term: i for i, term in enumerate(vocabulary)}
    queries = [(np.array([number[t] for t in w], np.int32), np.array([weight[number[t]] for t in w], np.int64)) for w in wanted]
    weights = docs.sparkSession.sparkContext.broadcast(weight)
    documents, all_terms = total["documents"], max(total["terms"], 1)

    def impacts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = batch.column("terms"), batch.column("times").flatten().to_numpy()
            length = batch.column("length").to_numpy()
            m = 50 + 50 * length * documents // all_terms
            sizes = np.diff(found.offsets.to_numpy())
            impact = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(m, sizes))
            # With the root of a term's weight on both sides, frequent words don't make a vector long.
            squares = np.append(0, np.cumsum(weights.value[found.flatten().to_numpy()] * impact.astype(float) ** 2))
            ends = np.cumsum(sizes)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(impact, pa.int64()))
            norm = np.sqrt(np.maximum(squares[ends] - squares[ends - sizes], 0))
            yield pa.RecordBatch.from_arrays([batch.column("id"), found, lists, pa.array(norm)], names=["id", "terms", "impacts", "norm"])

    vectors = counted.where("id is not null and size(terms) > 0")
    buckets = _bucketed(vectors.mapInArrow(impacts, "id long, terms array<int>, impacts array<long>, norm double"))
    in_first = (F.shiftright("place", 33) + F.col("place")) % FIRST_SHARE == 0
    first = stored(_ranked(_searched(buckets.where(in_first), queries, {}, k), k), "first")
    floors = {r["query"]: r["score"] for r in first.where(F.col("rank") == k).collect()}
    rest = _searched(buckets.where(~in_first), queries, floors, k)
    return _ranked(first.drop("rank").union(rest), k).select("query", "rank", "id", "score")


def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int, id_column: str = "doc_id", text_column: str = "text",
    query_id: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; equal scores go by ascending id.
    A document's score sums, over the query's different terms, the term's weight (rare terms weigh
    more) times its impact, which grows with its occurrences and falls with the document's length.
    Document ids are whole numbers; those without one count in the statistics but are not found.
    Null or empty texts match nothing. Rows that share an id are separate documents or queries.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    queries = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text"))
    schema = f"query_id {queries.schema['query_id'].dataType.simpleString()}, query long"
    results, batch, chars = [], [], 0

    def search() -> None:
        found = _batch_results(docs, [r["text"] for r in batch], k)
        names = spark.createDataFrame([(r["query_id"], i) for i, r in enumerate(batch)], schema)
        results.append(found.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score"))

    for row in queries.toLocalIterator():
        batch.append(row)
        chars += len(row["text"] or "") + 100
        if chars >= BATCH_CHARS:
            search()
            batch, chars = [], 0
    if batch or not results:
        search()
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out


def benchmark_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that each benchmark item's words describe best."""
    found = ranked_search(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), k=50)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
