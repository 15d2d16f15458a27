"""Exact n-gram Jaccard join: subset keys for small sets, inverted lists for large ones.

Documents link when the Jaccard similarity of their word-shingle sets reaches a
threshold. Equal sets are merged first. Small sets then meet through hashes of
their subsets: two similar sets share one that lacks few elements. Large sets
meet in the inverted lists of their rarest shingles. The size where one gives
way to the other is where enumerating subsets starts to cost more than scanning
lists. Pairs are confirmed on the full sets, and only as many as it takes to
know the connected components.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.llm.components import connected_components
from highwater.llm.shared import read_input, stored

WORDS = 4
PERCENT = 85
#: Shingle counters that a task keeps, and those kept of all tasks. They only order
#: shingles by frequency: any order gives the same links.
TASK_COUNTERS, COUNTERS = 20_000, 50_000
#: Bits of the sketch that travels with list entries. A second one, of two bits a
#: shingle or more, rules out pairs of large sets before their texts are read.
BITS = 512
#: Up to so many document ids are sent to all tasks; more meet the documents in a shuffle.
SENT_IDS = 4_000_000
#: Largest set size for which subsets may be enumerated.
LARGEST_SMALL = 26
#: List entries that one task looks at together, on average.
BUCKET = 300_000
#: Entries of one list that a task looks at together; longer lists are split.
LIST_PART = 100_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles, A-Z in lower case; one for a shorter text."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(tokens) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(tokens))] if tokens else [], np.uint64)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    mixed = single[: len(single) - words + 1].copy()
    for k in range(1, words):
        mixed = mixed * _ODD + single[k : len(single) - words + 1 + k]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _least_overlap(size: int, percent: int) -> int:
    return -(-percent * size // 100)


def _frequent(batches, words: int):
    """Heavy-hitter counts of the shingles of one task: what falls out of the table was rare."""
    kept, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for rows in batches:
        sets = [shingle_set(t, words) for t in rows["text"]]
        found, n = np.unique(np.concatenate([kept[:0], *sets]), return_counts=True)
        found, n = found[n > 1], n[n > 1]
        kept, place = np.unique(np.concatenate([kept, found]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n]), len(kept)).astype(np.int64)
        if len(kept) > TASK_COUNTERS:
            top = np.argpartition(-counts, TASK_COUNTERS)
            floor = counts[top[TASK_COUNTERS]]
            left = counts > floor
            kept, counts = kept[left], counts[left] - floor
    yield pd.DataFrame({"shingle": kept.view(np.int64), "n": counts})


def _sketches(batches, words: int, percent: int, frequent):
    """Size, digest, rarest shingles and parity sketch of each text's set."""
    heavy, counts = frequent.value
    for rows in batches:
        out = []
        for text in rows["text"]:
            own = shingle_set(text, words)
            place = np.minimum(np.searchsorted(heavy, own), max(len(heavy) - 1, 0))
            weight = np.where(heavy[place] == own, counts[place], 0) if len(heavy) else np.zeros(len(own), np.int64)
            order = np.argsort(weight, kind="stable")
            n = len(own)
            first = own if n <= LARGEST_SMALL else own[order[: n - _least_overlap(n, percent) + 1]]
            if n <= LARGEST_SMALL:
                first = own[order]
            wide = parity_sketch(own, max(BITS, 1 << (2 * n).bit_length()))
            out.append((n, xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63), first.view(np.int64), len(first), parity_sketch(own, BITS), wide))
        names = ["n", "digest", "rarest", "n_rarest", "bits", "wide"]
        columns = list(zip(*out, strict=True)) or [[] for _ in names]
        yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()} | dict(zip(names, columns, strict=True)))


def _keys(batches, percent: int, boundary: int):
    """Keys under which a set looks for partners: subsets up to the boundary, rare shingles beyond it."""
    for rows in batches:
        ids, keys = [], []
        for doc_id, n, rarest in zip(rows["doc_id"], rows["n"], rows["rarest"], strict=True):
            own, least = np.asarray(rarest).view(np.uint64), _least_overlap(n, percent)
            found = []
            if percent * n <= 100 * boundary:  # partners of small sets too
                total = own.sum(dtype=np.uint64)
                for lacking in range(n - least + 1):
                    gone = np.array(list(combinations(range(n), lacking)), np.int64).reshape(comb(n, lacking), lacking)
                    found.append((total - own[gone].sum(axis=1, dtype=np.uint64)) * _ODD + np.uint64(n - lacking))
            if n > boundary:
                found.append(own[: n - least + 1])
            keys += found
            ids.append(np.full(sum(map(len, found)), doc_id))
        yield pd.DataFrame({"key": np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64), "doc_id": np.concatenate([np.empty(0, np.int64), *ids])})


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """The entries of lists that hold more than one set."""
    rows = rows.drop_duplicates(["key", "doc_id"])
    return rows[rows["key"].duplicated(keep=False)][["key", "doc_id"]]


def _may_link(sizes: np.ndarray, bits: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """False where sizes or sketches rule a link out: sets differ in at least the bits in which their sketches do."""
    x, y = sizes[a], sizes[b]
    fits = 100 * np.minimum(x, y) >= percent * np.maximum(x, y)
    most = (x + y) * (100 - percent) // (100 + percent)
    near = np.flatnonzero(fits & (most < BITS))
    apart = np.bitwise_count(bits[a[near]] ^ bits[b[near]]).sum(axis=1)
    fits[near[apart > most[near]]] = False
    return fits


def _columns(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), BITS // 64)
    return rows["key"].to_numpy(), rows["doc_id"].to_numpy(), rows["n"].to_numpy(), bits


def _to_leaders(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs each set with the one in its list that shares most of its shingles with others."""
    rows = rows.sort_values(["key", "share", "doc_id"], ascending=[True, False, True])
    keys, ids, sizes, bits = _columns(rows)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    leader = np.repeat(starts, np.diff(np.r_[starts, len(keys)]))
    each = np.flatnonzero(leader != np.arange(len(keys)))
    each = each[_may_link(sizes, bits, leader[each], each, percent)]
    return pd.DataFrame({"a": ids[leader[each]], "b": ids[each]}).drop_duplicates()


def _across(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """All pairs of a list that may link and are not yet known to be connected."""
    parts = rows.groupby("key")["component"].transform("nunique")
    rows = rows[parts > 1].sort_values(["key", "n"])
    keys, ids, sizes, bits = _columns(rows)
    component, found = rows["component"].to_numpy(), []
    left, step = np.arange(len(keys)), 1
    while len(left):
        left = left[left + step < len(keys)]
        other = left + step
        left = left[(keys[left] == keys[other]) & (100 * sizes[left] >= percent * sizes[other])]
        apart = left[component[left] != component[left + step]]
        apart = apart[_may_link(sizes, bits, apart, apart + step, percent)]
        found.append(np.stack([ids[apart], ids[apart + step]], axis=1))
        step += 1
    pairs = np.concatenate([np.empty((0, 2), np.int64), *found])
    return pd.DataFrame({"a": pairs.min(axis=1, initial=1 << 62), "b": pairs.max(axis=1, initial=-1)}).drop_duplicates()


def parity_sketch(own: np.ndarray, bits: int) -> bytes:
    """One bit for each hash range: whether the set has an odd number of members there."""
    place = (own >> np.uint64(65 - bits.bit_length())).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=bits) & 1).astype(np.uint8)).tobytes()


def _apart(x: bytes, y: bytes) -> int:
    """Bits in which two sketches differ, the longer one folded to the length of the other."""
    x, y = (np.unpackbits(np.frombuffer(v, np.uint8)) for v in (x, y))
    bits = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(v.reshape(bits, -1), axis=1) for v in (x, y))
    return int(np.count_nonzero(x != y))


def _of_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is in one of the pairs."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "join-ids")
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", "left_semi")


def confirmed_links(docs: DataFrame, sketches: DataFrame, pairs: DataFrame, words: int, percent: int, nearest_only: bool = False) -> DataFrame:
    """The pairs whose full sets are similar enough; texts are read only where the wide sketches agree.

    With ``nearest_only``, each ``b`` is confirmed against the nearest ``a`` by sketch alone.
    """

    def compare(batches):
        for rows in batches:
            rows["apart"] = np.array([_apart(x, y) for x, y in zip(rows["x"], rows["y"], strict=True)], np.int64)
            most = (rows["n"] + rows["m"]) * (100 - percent) // (100 + percent)
            yield rows.loc[rows["apart"] <= most, ["a", "b", "apart"]]

    def check(batches):
        last, x = None, None
        for rows in batches:
            good = []
            for a, s, t in zip(rows["a"], rows["s"], rows["t"], strict=True):
                if (a, s) != last:  # the join leaves the pairs of one document together
                    last, x = (a, s), shingle_set(s, words)
                y = shingle_set(t, words)
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield rows.loc[np.array(good, bool), ["a", "b"]]

    pairs = stored(pairs.distinct(), "join-pairs")
    wide = _of_pairs(sketches.select("doc_id", F.col("n").cast("long").alias("n"), "wide"), pairs)
    x, y = wide.toDF("a", "n", "x"), wide.toDF("b", "m", "y")
    close = pairs.join(x, "a").join(y, "b").select("a", "b", "n", "m", "x", "y").mapInPandas(compare, "a long, b long, apart long")
    if nearest_only:
        close = close.groupBy("b").agg(F.min_by("a", F.struct("apart", "a")).alias("a"))
    close = stored(close.select("a", "b").distinct(), "join-close-pairs")
    texts = _of_pairs(docs, close)
    both = close.join(texts.toDF("b", "t"), "b").join(texts.toDF("a", "s"), "a")
    return stored(both.select("a", "b", "s", "t").mapInPandas(check, "a long, b long"), "join-links")


def _boundary(frequent: np.ndarray, entries: int, percent: int) -> int:
    """Largest size at which a set has fewer subset keys than entries in the lists it would scan."""
    length = 1 + float((frequent.astype(float) ** 2).sum()) / max(entries, 1)
    best = 0
    for n in range(1, LARGEST_SMALL * percent // 100 + 1):
        lacking = n - _least_overlap(n, percent)
        if sum(comb(n, k) for k in range(lacking + 1)) <= (lacking + 1) * length:
            best = n
    return best


def _without_long(keys: DataFrame, list_part: int) -> tuple[DataFrame, DataFrame]:
    """Entries of ordinary lists, and those of lists with more than ``list_part`` entries with the ``parts`` to split them into."""
    counts = keys.groupBy("key").agg(F.count("*").alias("entries")).where(F.col("entries") > list_part)
    long = stored(counts.select("key", F.ceil(F.col("entries") / list_part).cast("int").alias("parts")), "join-long-lists")
    return keys.join(long, "key", "left_anti"), keys.join(long, "key").distinct()


def _meeting_parts(placed: DataFrame) -> DataFrame:
    """Brings every two parts of a split list together, unless all of the list is connected already."""
    split = placed.where("parts > 1")
    open_lists = split.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("key")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda q: q != F.col("part"))
    met = split.join(open_lists, "key", "left_semi").withColumn("other", F.explode(others))
    met = met.withColumn("part", F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).drop("other")
    return placed.where("parts = 1").unionByName(met)


def linked_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, list_part: int = LIST_PART) -> DataFrame:
    """Size of each document's shingle set and its component under Jaccard links of ``percent`` or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    A text with fewer than ``words`` words has one shingle; a NULL or blank one
    has none and links with nothing. ``component_id`` is the smallest doc_id
    reachable by links. Rows that repeat a doc_id count as one document.

    Components need two passes over the lists. The first confirms each set
    against one leader per list, which joins most of a group of copies. The
    second takes all pairs that are still in different components, so that no
    link is lost; a group of copies is not expanded into its pairs. Lists of more
    than ``list_part`` entries are split: each part has its own leader in the first
    pass, and every two parts meet in the second.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = docs.select("text").mapInPandas(lambda b: _frequent(b, words), "shingle long, n long")
    top = counted.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COUNTERS).toArrow().to_pandas()
    heavy = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(heavy)
    frequent = docs.sparkSession.sparkContext.broadcast((heavy[order], top["n"].to_numpy(np.int64)[order]))
    schema = "doc_id long, n int, digest long, rarest array<long>, n_rarest int, bits binary, wide binary"
    sketches = stored(docs.mapInPandas(lambda b: _sketches(b, words, percent, frequent), schema), "join-sketches")
    classes = stored(sketches.where("n > 0").groupBy("n", "digest").agg(F.min("doc_id").alias("first")), "join-classes")
    single = sketches.join(classes.select(F.col("first").alias("doc_id"), "n", "digest"), ["doc_id", "n", "digest"], "left_semi")

    size = classes.agg(F.sum("n"), F.count("*")).first()
    boundary = _boundary(top["n"].to_numpy(), size[0] or 0, percent)
    buckets = 1 + (size[0] or 0) * (100 - percent) // 100 // BUCKET
    bucket = lambda *of: F.pmod(F.xxhash64(*of), F.lit(buckets)).alias("bucket")
    keys = stored(single.select("doc_id", "n", "rarest").mapInPandas(lambda b: _keys(b, percent, boundary), "key long, doc_id long"), "join-keys")
    ordinary, long = _without_long(keys, list_part)
    shared = ordinary.groupBy(bucket("key")).applyInPandas(_shared, "key long, doc_id long").withColumn("parts", F.lit(1))
    part = F.pmod(F.xxhash64("key", "doc_id"), F.col("parts")).cast("int")
    shared = stored(shared.unionByName(long).withColumn("part", part), "join-lists")
    share = shared.groupBy("doc_id").agg(F.count("*").alias("shared"))
    known = single.join(share, "doc_id").select("doc_id", "n", "bits", (F.col("shared") / F.col("n_rarest")).alias("share"))
    lists = shared.join(stored(known, "join-known"), "doc_id")

    pairs = lists.groupBy(bucket("key", "part"), "part").applyInPandas(lambda rows: _to_leaders(rows, percent), "a long, b long")
    links = confirmed_links(docs, sketches, pairs, words, percent, nearest_only=True)
    groups = stored(connected_components(links), "join-groups")
    placed = lists.join(groups, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id"))
    rest = _meeting_parts(placed).groupBy(bucket("key", "part"), "part").applyInPandas(lambda rows: _across(rows, percent), "a long, b long")
    more = confirmed_links(docs, sketches, rest, words, percent)
    if not more.isEmpty():
        groups = stored(connected_components(links.unionByName(more)), "join-groups")

    named = classes.join(groups, F.col("first") == F.col("node"), "left").select("n", "digest", F.coalesce("component", "first").alias("component_id"))
    return sketches.select("doc_id", "n", "digest").join(named, ["n", "digest"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document among near copies."""
    return linked_documents(read_input(spark, tables_dir, "documents"))


def first_of_each_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that come first in their group of near copies, with unchanged columns."""
    lost = linked_documents(docs, words, percent).where("component_id != doc_id").select("doc_id")
    return docs.alias("docs").join(lost.alias("lost"), F.expr("docs.doc_id = lost.doc_id"), "left_anti")
