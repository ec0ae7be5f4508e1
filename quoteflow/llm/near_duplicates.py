"""Groups of near-duplicate documents, with b-bit MinHash.

A document is the set of its word shingles. Each set is reduced to 160 minima: banded, they bring
similar documents together, and their two lowest bits, packed, estimate a pair's similarity by
counting bits. Pairs that the estimate can't rule out are confirmed on the full sets.

Identical sets are handled once. Sets that share a band, directly or through others, are a family.
Large families are cut into blocks and compared block by block inside tasks, which return only the
links that hold groups together, so no link is lost and no group is multiplied out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.common import forget_kept, mixed, stored, table, with_findings

BANDS, BAND_ROWS = 32, 5
#: Low bits kept of each minimum.
BITS = 2
#: Standard errors by which an estimate may fall short of the wanted similarity.
ERRORS = 5
#: Documents of a family that are compared at once, and shingles at a time.
BLOCK, COLUMNS = 512, 1024
#: Up to so many candidates, their ids and places are sent to all executors (24 bytes each).
BROADCAST_ROWS = 2_000_000

_WORD = re.compile(rb"[^ \t-\r]+")
_ODD = mixed(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; only A-Z are lower-cased.

    A text with fewer words is one shingle; without words there is none.
    """
    words = _WORD.findall((text or "").encode().lower())
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return each
    n = len(words) - size + 1
    rolled = np.full(n, np.uint64(size))
    for i in range(size):
        rolled = mixed(rolled * _PLACE + each[i : i + n])
    return np.unique(rolled)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """A row per set with the least of its hashes under each of 160 orders; zeros for an empty set."""
    sizes = np.array([len(s) for s in sets])
    out = np.zeros((len(sets), len(_ODD)), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        every = np.concatenate([sets[i] for i in full])
        starts = np.cumsum(sizes[full]) - sizes[full]
        for k, odd in enumerate(_ODD):
            out[full, k] = np.minimum.reduceat(every * odd, starts)
    return out


def band_hashes(found: np.ndarray) -> np.ndarray:
    """Each band's minima as one number, which also tells the band."""
    bands = np.full((len(found), BANDS), np.arange(BANDS), np.uint64)
    for row in range(BAND_ROWS):
        bands = mixed(bands * _PLACE + found[:, row::BAND_ROWS])
    return bands.view(np.int64)


def low_bits(found: np.ndarray) -> np.ndarray:
    """The packed low bits of the minima; mixed, as a product's low bits depend on few others."""
    low = mixed(found)
    planes = [np.packbits((low >> np.uint64(b)) & np.uint64(1) != 0, axis=1) for b in range(BITS)]
    return np.concatenate(planes, axis=1)


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of each left row with each right row of packed bits.

    Corrected for minima that differ but have the same low bits.
    """
    apart = (left[:, None] ^ right[None]).reshape(len(left), len(right), BITS, -1)
    differ = np.bitwise_count(np.bitwise_or.reduce(apart, axis=2)).sum(axis=2)
    by_chance = 2.0**-BITS
    return (1 - differ / (BANDS * BAND_ROWS) - by_chance) / (1 - by_chance)


def lowest_estimate(similarity: float) -> float:
    """What the estimate of a pair with this similarity hardly ever falls below."""
    by_chance = 2.0**-BITS
    same = similarity + (1 - similarity) * by_chance
    return similarity - ERRORS * np.sqrt(same * (1 - same) / (BANDS * BAND_ROWS)) / (1 - by_chance)


def similar_pairs(sets: list[np.ndarray], bits: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Pairs (i, j) of ``left`` and ``right`` positions whose sets share ``percent`` of their union."""
    likely = estimated_similarity(bits[left], bits[right]) >= lowest_estimate(percent / 100)
    likely &= left[:, None] != right[None]
    if not likely.any():
        return np.zeros((0, 2), np.int64)
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, times = np.unique(every, return_inverse=True, return_counts=True)
    # Only shingles that two sets have can be common to a pair.
    number = np.cumsum(times > 1) - 1
    common = times[column] > 1
    owner, column = owner[common], number[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int((times > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        shared += has[left] @ has[right].T
    union = sizes[left][:, None] + sizes[right][None] - shared
    i, j = np.nonzero(likely & (100 * shared >= percent * union))
    return np.column_stack([left[i], right[j]])


def spanning(pairs: np.ndarray, size: int) -> list[tuple[int, int]]:
    """As few of the pairs as keep everything connected that they connect."""
    parent = list(range(size))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    out = []
    for a, b in pairs.tolist():
        x, y = root(a), root(b)
        if x != y:
            parent[x] = y
            out.append((a, b))
    return out


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id in reach, for all that ``links`` (a, b) join.

    Each round takes the smallest component next door, then that component's own component.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    nodes = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).toDF("id", "component"), "components")
    while True:
        near = both.join(nodes.toDF("b", "near"), "b").groupBy("a").agg(F.min("near").alias("near")).toDF("id", "near")
        lower = nodes.join(near, "id").withColumn("lower", F.least("component", "near"))
        after = lower.join(nodes.toDF("lower", "beyond"), "lower").select("id", "component", "beyond")
        after = stored(after, "components")
        if after.where("beyond <> component").isEmpty():
            return nodes
        nodes = after.select("id", F.col("beyond").alias("component"))


def _compared(tiles: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found in each tile, between its rows marked ``left`` and those marked ``right``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[dict]) -> pa.RecordBatch:
            sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
            bits = np.stack([np.frombuffer(r["bits"], np.uint8) for r in rows])
            left, right = (np.flatnonzero([r[side] for r in rows]) for side in ("left", "right"))
            found = spanning(similar_pairs(sets, bits, left, right, percent), len(rows))
            ids = [[rows[pair[side]]["id"] for pair in found] for side in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(i, id_type) for i in ids], names=["a", "b"])

        forget_kept()
        tile, rows, id_type = None, [], None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for at in range(0, batch.num_rows, BLOCK):
                for row in batch.slice(at, BLOCK).to_pylist():
                    if (row["family"], row["tile"]) != tile and rows:
                        yield links(rows)
                        rows = []
                    tile = row["family"], row["tile"]
                    rows.append(row)
        if rows:
            yield links(rows)

    kind = tiles.schema["id"].dataType.simpleString()
    together = tiles.repartition("family", "tile").sortWithinPartitions("family", "tile")
    return together.mapInArrow(compare, f"a {kind}, b {kind}")


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links that connect what is similar among ``members`` (id, family, block, blocks, bits, shingles).

    All blocks of a family are compared with its first one. What that leaves outside the family's
    largest component is compared with all blocks.
    """
    columns = ["id", "family", "bits", "shingles"]
    everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("tile")
    first = members.where("block = 0").select(*columns, everywhere, F.lit(True).alias("left"), (F.col("tile") == 0).alias("right"))
    others = members.where("block > 0").select(
        *columns, F.col("block").alias("tile"), F.lit(False).alias("left"), F.lit(True).alias("right")
    )
    links = stored(_compared(first.union(others), percent), "similar")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    placed = large.join(connected(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("family", "component").count().groupBy("family").agg(F.max_by("component", "count").alias("main"))
    rest = stored(placed.join(sizes, "family").where("component <> main").select(*columns, "blocks"), "rest")
    groups = rest.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("groups"))
    rest = rest.join(groups, "family").withColumn("group", F.pmod(F.xxhash64("id", F.lit(1)), "groups"))
    left = rest.select(*columns, "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("left"))
    right = large.join(groups, "family").select(
        *columns, F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), "block", F.lit(False).alias("left")
    )
    tiles = left.union(right).select(*columns, F.concat_ws("/", "group", "block").alias("tile"), "left", (~F.col("left")).alias("right"))
    return links.union(_compared(tiles, percent))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id``, the smallest id in reach, for each document.

    Two documents are linked if their shingle sets share at least ``percent`` of their union;
    links chain. A text without words is linked with nothing, and neither is a null id. Rows that
    share an id are linked with whatever any of them is linked with. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def prepared(find: Callable[[list[str | None]], list]) -> Callable[[list[str | None]], list]:
        forget_kept()
        return find

    def sketch(texts: list[str | None]) -> list:
        sets = [shingle_hashes(t, shingle_words) for t in texts]
        return [[len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], list(band_hashes(minima(sets)))]

    def detail(texts: list[str | None]) -> list:
        sets = [shingle_hashes(t, shingle_words) for t in texts]
        return [[b.tobytes() for b in low_bits(minima(sets))], [s.tobytes() for s in sets]]

    found = with_findings(docs, "text", lambda: prepared(sketch), "n_shingles long, set_key binary, bands array<long>")
    sketched = stored(found.select("row.id", "n_shingles", "set_key", "bands"), "sketches")
    usable = sketched.where("n_shingles > 0 and id is not null")
    classes = stored(usable.groupBy("set_key").agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands")), "classes")

    banded = classes.select(F.col("first").alias("b"), F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a < last")
    # Each document and all its leaders are linked to the least of them, which connects as much as
    # links between all of them would.
    led = banded.join(leaders.select("band", "a"), "band").groupBy("b").agg(F.min("a").alias("a"), F.collect_set("a").alias("leaders"))
    families = connected(led.select("a", F.explode(F.array_union("leaders", F.array("b"))).alias("b")).where("a <> b").distinct())

    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = families.join(sizes, "component").select(
        "id", F.col("component").alias("family"), "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block")
    )
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    texts = docs.join(members, "id")
    detailed = with_findings(texts, "text", lambda: prepared(detail), "bits binary, shingles binary")
    detailed = stored(detailed.select("row.id", "row.family", "row.blocks", "row.block", "bits", "shingles"), "members")
    joined = connected(_links(detailed, percent)).toDF("first", "component")

    whole = sketched.select("id", "n_shingles", "set_key").join(classes.select("set_key", "first"), "set_key", "left")
    alone = (F.col("n_shingles") == 0) | F.col("id").isNull()
    return whole.join(joined, "first", "left").select(
        "id", "n_shingles", F.when(alone, F.col("id")).otherwise(F.coalesce("component", "first")).alias("component_id")
    )


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on pairs of words; the first of each is kept."""
    found = near_duplicates(table(spark, source_dir, "documents"), shingle_words=2)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
