"""Exact search for the vectors with the largest inner product with each query.

Vectors are dealt into buckets of similar length (norm), longest first. A query that already has k
results knows which cosine a vector of the next bucket would need to enter. If no vector can have
it, the bucket is skipped. If it is high, only vectors whose value in the query's strongest
coordinate allows it are multiplied out; if it is low, only those that are long enough.

Queries and buckets meet in tiles: a block of queries passes over one lane of buckets in a task,
and the best of all lanes are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.common import stored, table

BUCKET_ROWS = 4096
QUERY_ROWS = 512
#: Buckets are dealt to the lanes in turn, so that every lane starts with long vectors.
LANES = 8
#: From this cosine on, candidates are chosen by coordinate, below it by length.
HIGH_COSINE = 0.6


class _Best:
    """The k best (score, id) so far of each query in a block; ties go to smaller ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.sqrt((vectors**2).sum(axis=1))
        self.strongest = np.abs(vectors).argmax(axis=1)
        self.found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in ids]
        self.floor = np.full(len(ids), -np.inf)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores >= self.floor[query]) & (ids != self.ids[query])
        if not good.any():
            return
        scores = np.concatenate([self.found[query][0], scores[good]])
        ids = np.concatenate([self.found[query][1], ids[good]])
        if len(scores) > self.k:
            # Only ties with the k-th score are left to sort beside the k best.
            enough = scores >= np.partition(scores, -self.k)[-self.k]
            scores, ids = scores[enough], ids[enough]
        order = np.lexsort((ids, -scores))[: self.k]
        self.found[query] = scores[order], ids[order]
        if len(order) == self.k:
            self.floor[query] = scores[order[-1]]

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Add what a bucket has to offer; its vectors are sorted by falling norm."""
        norms = np.sqrt((vectors**2).sum(axis=1))
        limit = norms[0] * self.norms
        needed = np.divide(self.floor, limit, out=np.where(self.floor > 0, np.inf, -np.inf), where=limit > 0)
        open_ = needed <= 1 + 1e-9
        by_length = np.flatnonzero(open_ & (needed < HIGH_COSINE))
        if len(by_length):
            shortest = np.where(self.floor > 0, self.floor / np.maximum(self.norms, 1e-300), 0)[by_length].min()
            n = int(np.searchsorted(-norms, -shortest * (1 - 1e-9), side="right"))
            for query, scores in zip(by_length, self.vectors[by_length] @ vectors[:n].T, strict=True):
                self.add(query, scores, ids[:n])
        by_coordinate = np.flatnonzero(open_ & (needed >= HIGH_COSINE))
        if len(by_coordinate):
            unit = vectors / np.maximum(norms, 1e-300)[:, None]
        for query in by_coordinate:
            axis, cosine = self.strongest[query], min(1.0, needed[query])
            own = self.vectors[query, axis] / self.norms[query]
            reach = np.sqrt(max(0.0, (1 - cosine**2) * (1 - own**2))) + 1e-9
            near = np.flatnonzero(np.abs(unit[:, axis]) >= abs(own) * cosine - reach)
            self.add(query, vectors[near] @ self.vectors[query], ids[near])


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "vector"
) -> DataFrame:
    """For each query its ``k`` rows of ``vectors`` with the largest inner product, itself excepted.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.
    Both inputs have long ids and equally long arrays of whole numbers, whose products must stay
    below 2**53 to be exact. Null ids and null or empty vectors take no part.
    """

    def bucketed(rows: DataFrame, size: int, name: str) -> DataFrame:
        """Rows of similar norm packed together: ids and a matrix, longest first.

        ``place`` rises in that order; its upper bits tell the partition, the lower 33 the row in it.
        """
        rows = rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
        rows = rows.where("id is not null and size(v) > 0").withColumn(
            "norm", F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
        )

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, size):
                    part = batch.slice(at, size)
                    flat = part.column("v").flatten().to_numpy()
                    yield pa.RecordBatch.from_pydict(
                        {"ids": [part.column("id").to_numpy().tobytes()], "matrix": [flat.tobytes()]}
                    )

        ordered = rows.repartitionByRange(F.desc("norm"), "id").sortWithinPartitions(F.desc("norm"), "id")
        packed = ordered.mapInArrow(pack, "ids binary, matrix binary")
        return stored(packed.withColumn("place", F.monotonically_increasing_id()), name)

    blocks = bucketed(queries, QUERY_ROWS, "queries").withColumnRenamed("place", "block")
    buckets = bucketed(vectors, BUCKET_ROWS, "vectors")
    # Partitions may hold a single bucket each, so they count as well as the rows in them.
    lane = ((F.shiftright("place", 33) + F.col("place")) % LANES).cast("int")
    lanes = F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)))
    heads = blocks.select("block", lanes.alias("lane"), F.lit(-1).alias("place"), "ids", "matrix")
    tiles = buckets.join(F.broadcast(blocks.select("block"))).select(
        "block", lane.alias("lane"), "place", "ids", "matrix"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None

        def result(best: _Best) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(best.ids, [len(s) for s, _ in best.found])),
                    pa.array(np.concatenate([i for _, i in best.found])),
                    pa.array(np.concatenate([s for s, _ in best.found]).astype(np.int64)),
                ],
                names=["query_id", "vec_id", "score"],
            )

        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                matrix = np.frombuffer(row["matrix"]).reshape(len(ids), -1)
                if row["place"] >= 0:
                    best.visit(ids, matrix)
                    continue
                if best:
                    yield result(best)
                best = _Best(ids, matrix, k)
        if best:
            yield result(best)

    together = heads.unionByName(tiles).repartition("block", "lane").sortWithinPartitions("block", "lane", "place")
    found = together.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding, on components in whole 64ths."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    vectors = (
        table(spark, source_dir, "embeddings").where(finite)
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    )
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)
