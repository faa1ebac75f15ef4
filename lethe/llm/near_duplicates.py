"""Classes of near-duplicate documents by ProbMinHash.

1. Every text becomes a signature. Its different shingles arrive in a Poisson process each, all at the same rate; every
   arrival falls on a random register, and a register keeps the shingle that came first. A shingle drops out once its
   next arrival is later than all registers' first ones. Two texts agree in a register with the Jaccard similarity of
   their shingle sets, however often a shingle repeats within a text.
2. Registers are taken together in bands; texts that agree in a whole band share a bucket.
3. Pairs with an exact Jaccard similarity of their shingle sets of at least `similarity` are links, and connected
   texts are one class. All texts of a bucket are compared unless they are connected already:
   a. with the bucket's most central text, the one whose buckets are largest together. In a group of edited copies this
      is the text they derive from, if it is there, and one comparison for each copy connects the group;
   b. with a text drawn for each bucket, which connects most of a group that has no such text;
   c. in the buckets still in several parts, every text with every text of other parts, in blocks of bounded size.

Equal texts are one node from the start, however many documents have them. Null and empty texts are classes of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from lethe.llm.shingles import chunks, mixed, shingle_hashes, shingle_sets

#: Bands of a signature and registers of a band: a pair of similarity 0.8 shares a bucket with probability 0.9996.
BANDS, ROWS = 20, 5
SIMILARITY = 0.8
#: Bytes of shingle sets on either side of a block in which all texts are compared.
BLOCK_BYTES = 4_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(hashes: np.ndarray, offsets: np.ndarray, registers: int = BANDS * ROWS) -> np.ndarray:
    """One row of registers for each text; a text without shingles has zeros."""
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    # Equal shingles of one text come together under a key of both.
    _, first = np.unique(mixed(hashes + mixed(owner.astype(np.uint64) + _STEP)), return_index=True)
    shingle, owner = hashes[first], owner[first]
    earliest, holder = np.full(texts * registers, np.inf), np.zeros(texts * registers, np.uint64)
    state, time = shingle.copy(), np.zeros(len(shingle))
    while len(shingle):
        state = state + _STEP
        draw = mixed(state)
        time = time - np.log(((draw >> np.uint64(12)).astype(float) + 0.5) / 2.0**52)
        last = earliest.reshape(texts, registers).max(1)
        going = time < last[owner]
        shingle, owner, state, time = shingle[going], owner[going], state[going], time[going]
        at = owner * registers + (mixed(draw[going] ^ _STEP) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, at, time)
        won = earliest[at] == time
        holder[at[won]] = shingle[won]
    return holder.reshape(texts, registers)


def bands(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    grouped = signature.reshape(len(signature), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), grouped.shape[:2])
    for i in range(ROWS):
        keys = mixed(keys * _STEP + grouped[:, :, i])
    return keys.view(np.int64)


@F.arrow_udf(ArrayType(LongType()))
def band_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The keys of a text's buckets; none for a text without words."""
    for texts in chunks(batches):
        hashes, offsets = shingle_hashes(texts)
        full = np.diff(offsets) > 0
        keys = bands(signatures(hashes, offsets))[full]
        yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(full * BANDS)), pa.int32()), pa.array(keys.ravel()))


@F.arrow_udf(BinaryType())
def shingle_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A text's distinct shingle hashes, cut to 32 bits, in order."""
    for texts in chunks(batches):
        yield pa.array([np.unique((x >> np.uint64(32)).astype("<u4")).tobytes() for x in shingle_sets(texts)], pa.binary())


@F.arrow_udf(DoubleType())
def set_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard similarity of two shingle sets."""

    def jaccard(x: bytes, y: bytes) -> float:
        x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
        both = len(np.intersect1d(x, y, assume_unique=True))
        return both / max(len(x) + len(y) - both, 1)

    return pa.array([jaccard(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())


def members(nodes: DataFrame) -> DataFrame:
    """The buckets with several texts: bucket, node and the bucket's size, from `nodes` with columns node and keys."""
    member = nodes.select("node", F.explode("keys").alias("bucket"))
    sizes = member.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return member.join(sizes, "bucket").checkpoint()


def led(member: DataFrame, rank: Column) -> DataFrame:
    """The members without their buckets' leaders, the texts of the highest rank; `apart` where the two are not connected yet."""
    best = member.groupBy("bucket").agg(F.max(F.struct(rank.alias("rank"), "node", "root")).alias("best"))
    rest = member.join(best, "bucket").where("node <> best.node")
    return rest.select("bucket", "node", F.col("best.node").alias("leader"), (F.col("root") != F.col("best.root")).alias("apart")).checkpoint()


def verified(sets: DataFrame, rest: DataFrame, similarity: float) -> DataFrame:
    """Members and leaders as similar as asked for: node, leader. `sets` has columns node and shingles."""
    both = rest.where("apart").select("node", "leader").distinct().join(sets, "node").withColumnRenamed("shingles", "own")
    both = both.join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("other")), "leader")
    return both.where(set_similarity("own", "other") >= similarity).select("node", "leader")


def apart(member: DataFrame, roots: DataFrame) -> DataFrame:
    """The members, with their roots, of the buckets whose texts are not all connected."""
    known = member.select("bucket", "node").join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    several = known.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    return known.join(several, "bucket", "left_semi").checkpoint()


def block_links(block: pa.Table, similarity: float) -> pa.Table:
    """Links between a block's guests and its residents; as many as it takes to connect what is similar."""
    guest, root = block["guest"].to_numpy(), np.array(block["root"].combine_chunks().dictionary_encode().indices)
    sets = [np.frombuffer(x.as_buffer(), "<u4") for x in block["shingles"]]
    nodes, home, found = block["node"].to_pylist(), np.flatnonzero(~guest), []
    if len(home):
        sizes = np.array([len(sets[i]) for i in home])
        known, at = np.unique(np.concatenate([sets[i] for i in home]), return_inverse=True)
        starts, shared = np.append(0, np.cumsum(sizes)[:-1]), np.zeros(len(known), np.int64)
        for i in np.flatnonzero(guest):
            if (root[home] == root[i]).all():
                continue
            own = np.minimum(np.searchsorted(known, sets[i]), len(known) - 1)
            own = own[known[own] == sets[i]]
            shared[own] = 1
            both = np.add.reduceat(shared[at], starts)
            shared[own] = 0
            close = home[(both / (len(sets[i]) + sizes - both) >= similarity) & (root[home] != root[i])]
            joined, first = np.unique(root[close], return_index=True)
            found += [(nodes[i], nodes[j]) for j in close[first]]
            root[np.isin(root, joined)] = root[i]
    return pa.table({"node": pa.array([x for x, _ in found], pa.binary()), "leader": pa.array([y for _, y in found], pa.binary())})


def all_links(member: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (node, leader) that connect all similar texts of each bucket; `member` has columns bucket, node and root.

    Texts outside a bucket's largest part are guests of all its blocks of residents. Both sides are dealt out by bytes,
    so a block's size does not depend on the bucket's.
    """
    sized = member.join(sets.select("node", F.octet_length("shingles").alias("bytes")), "node")
    parts = sized.groupBy("bucket", "root").agg(F.sum("bytes").alias("bytes"))
    whole = parts.groupBy("bucket").agg(F.sum("bytes").alias("all"), F.max(F.struct("bytes", "root")).alias("most"))
    blocks = whole.select("bucket", F.col("most.root").alias("largest"), F.ceil(F.col("all") / BLOCK_BYTES).alias("homes"), F.ceil((F.col("all") - F.col("most.bytes")) / BLOCK_BYTES).alias("groups"))
    dealt = member.join(blocks, "bucket").withColumn("draw", F.xxhash64("node"))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    residents = dealt.select("bucket", "node", "root", F.lit(False).alias("guest"), F.pmod("draw", "homes").alias("home"), each("groups").alias("group"))
    guests = dealt.where("root <> largest").select("bucket", "node", "root", F.lit(True).alias("guest"), each("homes").alias("home"), F.pmod("draw", "groups").alias("group"))
    full = residents.union(guests).join(sets, "node")
    return full.groupBy("bucket", "home", "group").applyInArrow(lambda block: block_links(block, similarity), "node binary, leader binary")


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected with: node, root.

    Every round a node takes the smallest root among its neighbours and then that root's own root, until none changes.
    """
    edges = links.select("node", F.col("leader").alias("next")).union(links.select("leader", "node")).distinct().checkpoint()
    roots = edges.groupBy("node").agg(F.min("next").alias("root")).select("node", F.least("node", "root").alias("root")).checkpoint()
    while True:
        near = edges.join(roots.select(F.col("node").alias("next"), "root"), "next").groupBy("node").agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.col("root").alias("before"), F.least("root", "near").alias("root"))
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("far"))
        after = lower.join(jump, "root").select("node", "before", F.least("root", "far").alias("root")).checkpoint()
        roots = after.select("node", "root")
        if after.where("root <> before").isEmpty():
            return roots


def joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The roots after more links."""
    links = links.checkpoint()
    return roots if links.isEmpty() else connected(roots.select("node", F.col("root").alias("leader")).union(links))


def linked(texts: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The smallest node that each text with near duplicates is connected with: node, root.

    `texts` has columns node and text, a node once or more; `nodes` has each node once, and its keys.
    """
    member = members(nodes)
    central = member.groupBy("node").agg(F.sum("size").alias("central"))
    wanted = texts.join(central, "node", "left_semi").dropDuplicates(["node"])
    sets = wanted.select("node", shingle_set("text").alias("shingles")).checkpoint()
    rest = led(member.select("bucket", "node", F.col("node").alias("root")).join(central, "node"), F.col("central"))
    roots = connected(verified(sets, rest, similarity).checkpoint())
    rest = led(apart(rest, roots), F.xxhash64("bucket", "node"))
    roots = joined(roots, verified(sets, rest, similarity))
    return joined(roots, all_links(apart(rest, roots), sets, similarity))


def digest(text: str) -> Column:
    """What equal texts share; null for null and empty texts."""
    return F.when(F.col(text) != "", F.unhex(F.md5(F.col(text))))


def rooted(documents: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """Every document's key, node and root: its text's digest and the one its class is known by."""
    rows = documents.select(F.col(key).alias("key"), digest(text).alias("node"), F.col(text).alias("text"))
    texts = rows.where("node IS NOT NULL").select("node", "text")
    nodes = texts.select("node", band_keys("text").alias("keys")).dropDuplicates(["node"]).checkpoint()
    roots = linked(texts, nodes, similarity)
    return rows.select("key", "node").join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))


def classes(documents: DataFrame, key: str, text: str, similarity: float = SIMILARITY) -> DataFrame:
    """Every document's class: `key`, class_id (the smallest key in the class) and n_texts (its different texts).

    Documents with a null key and a text are compared like others; a class with null keys only has a null id.
    """
    named = rooted(documents, key, text, similarity)
    ids = named.where("root IS NOT NULL").groupBy("root").agg(F.min("key").alias("class_id"), F.count_distinct("node").alias("n_texts"))
    found = named.join(ids, "root", "left")
    alone = F.col("root").isNull()
    return found.select(F.col("key").alias(key), F.when(alone, F.col("key")).otherwise(F.col("class_id")).alias("class_id"), F.when(alone, 1).otherwise(F.col("n_texts")).alias("n_texts"))


def one_of_each(documents: DataFrame, key: str, text: str, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near duplicates: of every class the document with the smallest key stays.

    Documents with a null key all stay, as do those with a null or empty text. Different texts with the same key are
    different documents; rows that repeat both key and text stay once.
    """
    keyed = documents.where(F.col(key).isNotNull())
    named = rooted(keyed, key, text, similarity).where("root IS NOT NULL").checkpoint()
    first = named.groupBy("root").agg(F.min(F.struct("key", "node")).alias("first"))
    dropped = named.join(first, "root").where(F.struct("key", "node") != F.col("first")).select(F.col("key").alias("a dropped key"), F.col("node").alias("a dropped text")).distinct()
    # One shuffle by key and digest serves both steps; null and empty texts, which have no digest, stay apart.
    same = F.coalesce(digest(text), F.when(F.col(text).isNull(), F.lit(b"null")).otherwise(F.lit(b"")))
    marked = keyed.withColumn("a text's digest", same)
    rest = marked.join(dropped, (F.col(key) == F.col("a dropped key")) & (F.col("a text's digest") == F.col("a dropped text")), "left_anti")
    return rest.dropDuplicates([key, "a text's digest"]).drop("a text's digest").union(documents.where(F.col(key).isNull()))
