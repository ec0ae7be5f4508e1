"""A Merkle tree over a dataset: one digest that changes with any value, and a proof for every row.

Rows are leaves, grouped (by language, say) and ordered by id. A leaf's place in its group is the
number of smaller ids there. Instead of sorting, the ids are marked in bitmaps: 64 ids to a word, only
words with ids in them are kept, and directories above them add up how many ids lie before each. With
places known, each level of the tree puts digests into the eight numbered slots of their parent.

No step brings a whole group together: directories count at most 16,384 entries at a time, and a
parent has at most eight children. The last step orders the groups themselves, one row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.common import stored, table

#: Nodes that are hashed together: 2**3.
SLOT_BITS = 3
FAN_OUT = 1 << SLOT_BITS
#: Each directory entry covers 2**14 entries of the one below it; the upper one 2**16 of the uppermost.
DIRECTORY_BITS, DIRECTORIES = 14, 3
#: The word of a null id, which is smaller than that of any other.
NULL_WORD = -(1 << 58)
#: The tops of up to so many groups are sent to all executors (up to 3 kB each).
BROADCAST_GROUPS = 20_000
#: A digest is summed up as so many numbers of 32 bits.
LANES = 8


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row: each value after its length in bytes, so that values can't run together."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings in ``path``, from the lowest level up."""
    return F.aggregate(path, leaf, lambda below, level: digest(level["left"], below, level["right"]))


def siblings_digest(path: Column) -> Column:
    """The digest of all siblings in a path, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def places(words: DataFrame) -> DataFrame:
    """``words`` (group, word, bits) with ``before``, how many ids of the group lie in smaller words."""
    levels = [words.select("group", F.col("word").alias("entry"), F.bit_count("bits").cast("long").alias("n"))]
    above = F.shiftright("entry", DIRECTORY_BITS)
    for _ in range(DIRECTORIES):
        levels.append(levels[-1].groupBy("group", above.alias("entry")).agg(F.sum("n").alias("n")))

    def running(level: DataFrame, *within: str) -> DataFrame:
        earlier = Window.partitionBy("group", *within).orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
        return level.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    found = running(levels[-1])
    for level in reversed(levels[:-1]):
        inside = running(level.withColumn("above", above), "above")
        upper = found.select("group", F.col("entry").alias("above"), F.col("before").alias("start"))
        found = inside.join(upper, ["group", "above"]).select("group", "entry", (F.col("before") + F.col("start")).alias("before"))
    return words.join(found.withColumnRenamed("entry", "word"), ["group", "word"])


def parent(at: Column) -> Column:
    """The place of a node's parent on the next level."""
    return F.shiftright(at, SLOT_BITS)


def step(slots: Column, at: Column) -> Column:
    """What stands left and right of node ``at`` among its parent's slots."""
    slot = F.pmod(at, F.lit(FAN_OUT)).cast("int")
    left, right = F.slice(slots, F.lit(1), slot), F.slice(slots, slot + 2, F.lit(FAN_OUT))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def upward(slots: Column, at: Column, path: Column) -> Column:
    """The path of node ``at``, whose parent has these slots and this path; empty without a parent."""
    none = F.array().cast("array<struct<left:string,right:string>>")
    return F.when(slots.isNull(), none).otherwise(F.concat(F.array(step(slots, at)), path))


def tree(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree over ``nodes`` (group, at, nodes, digest), ``nodes`` being how many the group has.

    Returns the parents of the nodes (group, at, slots, path), with the digests of their children and the
    siblings above them, and the tops (group, digest). A single node is its group's top and has no parent.
    """
    slots = [
        F.max(F.when(F.pmod("at", F.lit(FAN_OUT)) == k, F.col("digest"))).alias(f"slot{k}") for k in range(FAN_OUT)
    ]
    levels, tops = [], nodes.where("nodes = 1").select("group", "digest")
    while not levels or not nodes.isEmpty():
        level = nodes.where("nodes > 1").groupBy("group", parent(F.col("at")).alias("at")).agg(
            F.shiftright(F.max("nodes") + FAN_OUT - 1, SLOT_BITS).alias("nodes"), *slots
        )
        filled = F.array_compact(F.array(*[f"slot{k}" for k in range(FAN_OUT)])).alias("slots")
        nodes = stored(
            level.select("group", "at", "nodes", filled).withColumn("digest", F.sha2(F.array_join("slots", ""), 256)), "nodes"
        )
        levels.append(nodes)
        tops = tops.union(nodes.where("nodes = 1").select("group", "digest"))
    paths = levels.pop().select("group", "at", "slots", F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    while levels:
        above = paths.select("group", F.col("at").alias("parent"), F.col("slots").alias("above"), "path")
        found = levels.pop().withColumn("parent", parent(F.col("at"))).join(above, ["group", "parent"], "left")
        paths = found.select("group", "at", "slots", upward(F.col("above"), F.col("at"), F.col("path")).alias("path"))
    return paths, tops


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """Each row of ``leaves`` (group string, id long, leaf, and any others) with its place in the tree.

    Adds ``place`` (from 0, in the group), ``subroot`` (of the group), ``root`` and ``path``, the siblings
    from the leaf up, for :func:`folded`. Groups are ordered by name, null first.

    Ids are meant to be unique in their group. Rows that share an id, or have none, form one leaf
    together: the digest of how many they are and of the sum of their digests, which needs no order.
    Such a row alone does not lead to the root. A null id comes first. No rows give no rows.
    """
    own = F.struct(*[F.col(c) for c in leaves.columns]).alias("row")
    # Null sorts before any name, and joins find it.
    name = F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("group")
    word = F.coalesce(F.shiftright("id", 6), F.lit(NULL_WORD)).alias("word")
    bit = F.coalesce(F.pmod("id", F.lit(64)), F.lit(0)).cast("int").alias("bit")
    rows = stored(leaves.select(own, name, word, bit), "leaves")

    sums = [F.sum(F.conv(F.substring("row.leaf", 8 * k + 1, 8), 16, 10).cast("long")).alias(f"sum{k}") for k in range(LANES)]
    ids = rows.groupBy("group", "word", "bit").agg(F.count("*").alias("rows"), F.max("row.leaf").alias("leaf"), *sums)
    shared = F.sha2(F.concat_ws(",", "rows", *[f"sum{k}" for k in range(LANES)]), 256)
    ids = stored(ids.select("group", "word", "bit", F.when(F.col("rows") == 1, F.col("leaf")).otherwise(shared).alias("digest")), "ids")

    words = stored(ids.groupBy("group", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")), "words")
    sizes = stored(words.groupBy("group").agg(F.sum(F.bit_count("bits")).alias("nodes")), "sizes")
    n_groups = sizes.count()

    def each_group(groups: DataFrame) -> DataFrame:
        return F.broadcast(groups) if n_groups <= BROADCAST_GROUPS else groups

    smaller = F.bit_count(F.expr("bits & ~shiftleft(-1L, bit)"))
    placed = ids.join(places(words), ["group", "word"]).join(each_group(sizes), "group").select(
        "group", "word", "bit", (F.col("before") + smaller).alias("at"), "nodes", "digest"
    )
    placed = stored(placed, "places")
    parents, subroots = tree(placed)

    order = F.row_number().over(Window.orderBy("name")).cast("long") - 1
    groups = subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "digest")
    groups = stored(groups.withColumn("at", order).withColumn("nodes", F.lit(n_groups).cast("long")), "groups")
    above, root = tree(groups)
    root = root.first()
    tops = groups.withColumn("parent", parent(F.col("at"))).join(above.drop("group").withColumnRenamed("at", "parent"), "parent", "left")
    tops = tops.select(
        F.col("name").alias("group"), F.col("digest").alias("subroot"), upward(F.col("slots"), F.col("at"), F.col("path")).alias("beyond")
    )

    found = rows.join(placed.select("group", "word", "bit", "at"), ["group", "word", "bit"]).withColumn("parent", parent(F.col("at")))
    found = found.join(parents.withColumnRenamed("at", "parent"), ["group", "parent"], "left").join(each_group(tops), "group")
    return found.select(
        "row.*", F.col("at").alias("place"), "subroot", F.lit(root and root["digest"]).alias("root"),
        F.concat(upward(F.col("slots"), F.col("at"), F.col("path")), "beyond").alias("path"),
    )


def verified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A manifest of all documents by language, put to the test: every third one, by a hash of its id,
    is changed to lower case, and each is checked against the root."""
    docs = table(spark, source_dir, "documents")
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    plain = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    original = leaf_digest(*map(F.col, names))
    leaves = docs.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("id"), original.alias("leaf"),
        F.when(changed, leaf_digest(*map(F.col, names[:-1]), plain)).otherwise(original).alias("found"),
    )
    manifest = merkle_manifest(leaves).withColumn("folded_root", folded(F.col("found"), F.col("path")))
    return manifest.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
