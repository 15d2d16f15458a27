"""Near copies by MinHash signatures and an exact join on their Hamming distance.

A signature holds ``SYMBOLS`` 16-bit MinHash values of a document's word
shingles. Two signatures that differ in at most ``distance`` places are found
for certain: cut into more than half as many chunks, at least one chunk differs
in a single place or none. So each signature is filed under all its chunks,
with each place in turn left out. Pairs that meet are confirmed on the full sets.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.llm.components import connected_components
from highwater.llm.overlap_join import confirmed_links, parity_sketch, shingle_set
from highwater.llm.shared import read_input, stored

WORDS = 5
PERCENT = 85
SYMBOLS = 64
#: Chance that two documents exactly as similar as asked for have signatures further apart than the distance allowed.
MISSED = 1e-6
#: Bits of the sketch that rules out pairs beside the signature.
BITS = 512
#: Entries of one list that a task compares with others at a time; longer lists are cut into blocks that all meet.
BLOCK = 2_000
#: Entries that one task looks at together, on average, and pairs that it compares at a time.
BUCKET, PAIRS = 50_000, 100_000
_RANDOM = np.random.default_rng(11)
_HASHES = _RANDOM.integers(0, 1 << 63, SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(0, 1 << 63, SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)


def largest_distance(percent: int) -> int:
    """Places in which signatures may differ, so that a pair with ``percent`` similarity is missed with chance ``MISSED`` at most."""
    differs, beyond = 1 - percent / 100, 0.0
    for places in range(SYMBOLS, -1, -1):
        beyond += comb(SYMBOLS, places) * differs**places * (1 - differs) ** (SYMBOLS - places)
        if beyond > MISSED:
            return places
    return 0


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set of shingle hashes that isn't empty, 16 bits each."""
    least = [np.min(shingles * h) for h in _HASHES]
    return (np.array(least, np.uint64) >> np.uint64(8)).astype(np.uint16)


def _signed(batches, words: int):
    """Size, digest, signature and parity sketches of each text's set."""
    for rows in batches:
        out = []
        for text in rows["text"]:
            own = shingle_set(text, words)
            places = signature(own).tobytes() if len(own) else b""
            wide = parity_sketch(own, max(BITS, 1 << (2 * len(own)).bit_length()))
            out.append((len(own), xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63), places, parity_sketch(own, BITS), wide))
        names = ["n", "digest", "places", "bits", "wide"]
        columns = list(zip(*out, strict=True)) or [[] for _ in names]
        yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()} | dict(zip(names, columns, strict=True)))


def _matrix(values: pd.Series, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype).reshape(len(values), -1)


def _filed(batches, distance: int):
    """Each signature under its chunks, every place left out once: a chunk may differ in that place."""
    chunks = np.array_split(np.arange(SYMBOLS), distance // 2 + 1)
    for rows in batches:
        weighed = _matrix(rows["places"], np.uint16).astype(np.uint64) * _PLACES
        keys = np.empty_like(weighed)
        for chunk in chunks:
            keys[:, chunk] = weighed[:, chunk].sum(axis=1, dtype=np.uint64)[:, None] - weighed[:, chunk]
        keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + np.arange(SYMBOLS, dtype=np.uint64)
        yield pd.DataFrame({"key": keys.ravel().view(np.int64), "doc_id": np.repeat(rows["doc_id"].to_numpy(), SYMBOLS)})


def _compared(rows: pd.DataFrame, distance: int, percent: int) -> pd.DataFrame:
    """Pairs of different components that meet in a list and whose signatures and sketches are close enough."""
    rows = rows.sort_values("meeting", ignore_index=True)
    asking = np.flatnonzero(rows["asks"])
    there = np.flatnonzero(~rows["asks"])
    meeting = rows["meeting"].to_numpy()
    first = np.searchsorted(meeting[there], meeting[asking], "left")
    count = np.searchsorted(meeting[there], meeting[asking], "right") - first
    ids, component, sizes = (rows[c].to_numpy() for c in ("doc_id", "component", "n"))
    places, bits = _matrix(rows["places"], np.uint16), _matrix(rows["bits"], np.uint64)
    found, total = [np.empty((0, 2), np.int64)], np.cumsum(count)
    for chunk in np.split(np.arange(len(asking)), np.flatnonzero(np.diff(total // PAIRS)) + 1):
        n = count[chunk]
        a = np.repeat(asking[chunk], n)
        b = there[np.repeat(first[chunk] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())] if n.sum() else a
        most = (sizes[a] + sizes[b]) * (100 - percent) // (100 + percent)
        left = (component[a] != component[b]) & (np.abs(sizes[a] - sizes[b]) <= most)
        a, b, most = a[left], b[left], most[left]
        left = (places[a] != places[b]).sum(axis=1) <= distance
        left &= np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1) <= most
        a, b = ids[a[left]], ids[b[left]]
        found.append(np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0))
    pairs = np.concatenate(found)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]}).drop_duplicates()


def _meetings(lists: DataFrame, leaders: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries of lists that hold several components, dealt so that every two of different components meet.

    In each list, entries outside the leader's component ask all others. Long
    lists are cut into blocks on both sides.
    """
    known = groups.select(F.col("node").alias("doc_id"), "component")
    placed = lists.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    main = leaders.join(known.toDF("leader", "main"), "leader", "left").select("key", F.coalesce("main", "leader").alias("main"))
    placed = stored(placed.join(main, "key").withColumn("outside", F.col("component") != F.col("main")).drop("main"), "signature-places")
    sizes = placed.groupBy("key").agg(F.count("*").alias("all"), F.count_if("outside").alias("out")).where("out > 0")
    blocks = sizes.select("key", F.ceil(F.col("all") / BLOCK).cast("int").alias("all"), F.ceil(F.col("out") / BLOCK).cast("int").alias("out"))
    rows = placed.join(blocks, "key")

    def dealt(own: str, other: str, asks: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("doc_id"), F.col(own)).cast("int")
        each = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("theirs")
        dealt = rows.where("outside" if asks else "true").select("key", "doc_id", "component", mine.alias("mine"), each)
        pair = ("mine", "theirs") if asks else ("theirs", "mine")
        return dealt.select("doc_id", "component", F.xxhash64("key", *pair).alias("meeting"), F.lit(asks).alias("asks"))

    return dealt("out", "all", True).unionByName(dealt("all", "out", False))


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Size of each document's shingle set, its component under links of ``percent`` or more, and whether it is kept.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    A text with fewer than ``words`` words has one shingle; a NULL or blank one
    has none and links with nothing. ``component_id`` is the smallest doc_id
    reachable by links; that document is ``kept``. Rows that repeat a doc_id
    count as one document, rows without one are left out. No rows give no rows.

    Two passes find the components. The first confirms each set against the
    leader of one of its lists, the set that shares most lists with others. The
    second compares sets of a list that are still in different components.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    distance = largest_distance(percent)
    schema = "doc_id long, n int, digest long, places binary, bits binary, wide binary"
    sketches = stored(docs.mapInPandas(lambda b: _signed(b, words), schema), "signature-sketches")
    classes = stored(sketches.where("n > 0").groupBy("n", "digest").agg(F.min("doc_id").alias("first")), "signature-classes")
    single = sketches.join(classes.select(F.col("first").alias("doc_id"), "n", "digest"), ["doc_id", "n", "digest"], "left_semi").dropDuplicates(["doc_id"])
    single = stored(single.select("doc_id", "n", "places", "bits"), "signature-sets")

    filed = single.select("doc_id", "places").mapInPandas(lambda b: _filed(b, distance), "key long, doc_id long")
    shared = filed.groupBy("key").agg(F.count("*").alias("entries")).where("entries > 1").select("key")
    lists = stored(filed.join(shared, "key", "left_semi"), "signature-lists")
    weight = lists.groupBy("doc_id").agg(F.count("*").alias("weight"))
    best = F.max(F.struct("weight", (-F.col("doc_id")).alias("minus"))).alias("best")
    leaders = stored(lists.join(weight, "doc_id").groupBy("key").agg(best).select("key", (-F.col("best.minus")).alias("leader")), "signature-leaders")
    pairs = lists.join(leaders, "key").where("doc_id != leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))
    links = confirmed_links(docs, sketches, pairs, words, percent, nearest_only=True)
    groups = stored(connected_components(links), "signature-groups")

    meetings = stored(_meetings(lists, leaders, groups), "signature-meetings")
    bucket = F.pmod(F.col("meeting"), F.lit(1 + meetings.count() // BUCKET)).alias("bucket")
    rest = meetings.join(single, "doc_id").groupBy(bucket).applyInPandas(lambda rows: _compared(rows, distance, percent), "a long, b long")
    more = confirmed_links(docs, sketches, rest, words, percent)
    if not more.isEmpty():
        groups = stored(connected_components(links.unionByName(more)), "signature-groups")

    named = classes.join(groups, F.col("first") == F.col("node"), "left").select("n", "digest", F.coalesce("component", "first").alias("component_id"))
    found = sketches.select("doc_id", "n", "digest").join(named, ["n", "digest"], "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document among near copies, and the one to keep of each."""
    return near_copies(read_input(spark, tables_dir, "documents"))
