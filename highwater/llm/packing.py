"""Packing documents into token sequences next to their lexical neighbours."""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.llm.shared import read_input, stored

WINDOW = 2048
END = 1
#: Rank file of the byte-level vocabulary in the tokenizer folder; it gives the ids of ``byte_bpe_50k.json``.
RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Documents in one shard of the index, on average.
SHARD = 2048
#: Directions on which documents are compared to deal them to shards.
DIRECTIONS = 64
#: Sampled documents that decide where shards part: at least so many, so many a shard, at most so many.
LEAST_SAMPLE, SHARD_SAMPLE, MOST_SAMPLE = 20_000, 32, 400_000
#: Steps that move the border between two clusters.
ROUNDS = 10
#: Terms of a seed that make up its query, and neighbours looked at before one is cut to fit.
QUERY_TERMS, NEIGHBOURS = 12, 32
K1, B = 1.2, 0.75


@lru_cache(maxsize=1)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str | None, ranks_path: str) -> np.ndarray:
    """Ids of ``text`` and the end id, as 16-bit integers."""
    return np.array([*encoding(ranks_path).encode_ordinary(text or ""), END], "<u2")


def _tokens(batches, ranks_path: str):
    for rows in batches:
        ids = [token_ids(t, ranks_path).tobytes() for t in rows["text"]]
        yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "ids": ids})


def _term_counts(batches):
    """Documents that hold each id, over the rows of one task."""
    counts = np.zeros(1 << 16, np.int64)
    for rows in batches:
        for ids in rows["ids"]:
            counts[np.unique(np.frombuffer(ids, "<u2"))] += 1
    found = np.flatnonzero(counts)
    yield pd.DataFrame({"term": found, "n": counts[found]})


@lru_cache(maxsize=1)
def _signs() -> np.ndarray:
    return np.random.default_rng(0).choice(np.array([-1, 1], np.int8), (1 << 16, DIRECTIONS))


def term_vectors(docs: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """The term weights of each document, projected at random: documents that share strong terms lie close."""
    out = np.zeros((len(docs), DIRECTIONS))
    for i, ids in enumerate(docs):
        terms, counts = np.unique(ids, return_counts=True)
        weights = idf[terms] * counts / (counts + K1 * (1 - B + B * len(ids) / WINDOW))
        out[i] = weights @ _signs()[terms] / max(np.linalg.norm(weights), 1e-9)
    return out.round(4)  # equal documents get equal vectors


class ShardTree:
    """Parts a corpus into shards of like documents.

    Each node parts a sample of vectors into two clusters of like size. A node that can't be parted, such as a large group of copies,
    is a leaf of several shards.
    """

    def __init__(self, sample: np.ndarray, shards: int):
        self.size = len(sample) / shards
        self.nodes: list[tuple[np.ndarray, float, int, int]] = []
        self.shards = 0
        self._grow(sample[np.lexsort(sample.T)])
        directions, limits, low, high = zip(*self.nodes, strict=True)
        self.directions, self.limits = np.array(directions), np.array(limits)
        self.low, self.high = np.array(low), np.array(high)

    def _grow(self, sample: np.ndarray) -> int:
        """Adds the nodes of ``sample``. A leaf has its first shard as ``low`` and minus their number as ``high``."""
        at, shards = len(self.nodes), max(1, round(len(sample) / self.size))
        self.nodes.append((np.zeros(DIRECTIONS), 0.0, self.shards, -shards))
        if shards > 1 and len(sample) >= 16:
            direction = np.linalg.eigh(np.cov(sample.T))[1][:, -1]
            goal = len(sample) * (shards // 2) // shards
            for _ in range(ROUNDS):  # two balanced clusters: part them between their means
                order = np.argsort(sample @ direction, kind="stable")
                direction = sample[order[goal:]].mean(axis=0) - sample[order[:goal]].mean(axis=0)
            along = np.einsum("ij,j->i", sample, direction)
            order = np.argsort(along, kind="stable")
            gaps = 1 + np.flatnonzero(np.diff(along[order]) > 1e-9)
            if len(gaps):
                cut = gaps[np.argmin(np.abs(gaps - goal))]
                limit = along[order[cut - 1 : cut + 1]].mean()
                self.nodes[at] = (direction, limit, self._grow(sample[order[:cut]]), self._grow(sample[order[cut:]]))
                return at
        self.shards += shards
        return at

    def shard_of(self, vectors: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """Shard of each vector; ``spread`` picks one where a leaf has several."""
        node = np.zeros(len(vectors), np.int64)
        while len(inner := np.flatnonzero(self.high[node] > 0)):
            here = node[inner]
            along = np.einsum("ij,ij->i", vectors[inner], self.directions[here])
            node[inner] = np.where(along < self.limits[here], self.low[here], self.high[here])
        return self.low[node] + spread % -self.high[node]


class _Index:
    """BM25 inverted index over the documents of one shard, with token ids as terms."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray):
        terms, counts = zip(*[np.unique(d, return_counts=True) for d in docs], strict=True)
        lengths = np.array([len(d) for d in docs], float)
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        weights = [idf[t] * c * (K1 + 1) / (c + norm[i]) for i, (t, c) in enumerate(zip(terms, counts, strict=True))]
        self.queries = [t[np.argsort(-w, kind="stable")[:QUERY_TERMS]] for t, w in zip(terms, weights, strict=True)]
        every, owner = np.concatenate(terms), np.repeat(np.arange(len(docs)), [len(t) for t in terms])
        order = np.argsort(every, kind="stable")
        self.owner, self.weight = owner[order], np.concatenate(weights)[order]
        self.at = np.searchsorted(every[order], np.arange((1 << 16) + 1))

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents by falling score against the seed's strongest terms; the best ones only are in order."""
        scores = np.zeros(len(unused))
        for term in self.queries[seed]:
            span = slice(self.at[term], self.at[term + 1])
            scores[self.owner[span]] += self.weight[span]
        scores[~unused] = -1.0
        if len(scores) <= NEIGHBOURS:
            best = np.arange(len(scores))
        else:
            best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS]
        best = best[scores[best] >= 0]
        return best[np.argsort(-scores[best], kind="stable")]


def pack_shard(docs: list[np.ndarray], idf: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover every id of ``docs`` once.

    Whole windows of a long document stand alone. Of the rests, the longest
    seeds a sequence, and its nearest unused neighbours fill it: first those
    that fit whole, then the nearest one is cut to size. Its rest stays in the
    pool, so only the last sequence of a shard is not full.
    """
    pieces, sequence = [], 0
    start = np.zeros(len(docs), np.int64)
    left = np.array([len(d) for d in docs], np.int64)
    for i in range(len(docs)):
        while left[i] >= window:
            pieces.append((i, int(start[i]), window, sequence, 0))
            start[i] += window
            left[i] -= window
            sequence += 1
    index, unused = _Index(docs, idf), left > 0

    def place(i: int, length: int, offset: int) -> int:
        pieces.append((i, int(start[i]), length, sequence, offset))
        start[i] += length
        left[i] -= length
        unused[i] = left[i] > 0
        return offset + length

    for seed in np.argsort(-left, kind="stable"):
        if not unused[seed]:
            continue
        used = place(seed, int(left[seed]), 0)
        while used < window and unused.any():
            near = index.neighbours(seed, unused)
            for i in near:
                if left[i] <= window - used:
                    used = place(i, int(left[i]), used)
            rest = near[unused[near]]
            if used < window and len(rest):
                used = place(rest[0], int(window - used), used)
        sequence += 1
    return pieces


def _shard_tree(tokens: DataFrame, total: int, idf: np.ndarray) -> ShardTree | None:
    """How to deal ``total`` documents to shards, from a sample of them; None if one shard holds all."""
    shards = 1 + total // SHARD
    if shards == 1:
        return None
    share = min(max(LEAST_SAMPLE, SHARD_SAMPLE * shards), MOST_SAMPLE) / total

    def project(batches):
        for rows in batches:
            vectors = term_vectors([np.frombuffer(x, "<u2") for x in rows["ids"]], idf)
            yield pd.DataFrame({"vector": [v.astype("<f4").tobytes() for v in vectors]})

    sampled = tokens.where(F.pmod(F.xxhash64("doc_id", "ids"), F.lit(1 << 30)) < int(share * (1 << 30))).select("ids")
    vectors = sampled.mapInPandas(project, "vector binary").toArrow()["vector"].to_pylist()
    return ShardTree(np.frombuffer(b"".join(vectors), "<f4").reshape(-1, DIRECTIONS).astype(float), shards)


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True) -> DataFrame:
    """Packs every row of ``docs`` into sequences of at most ``WINDOW`` token ids; one row per piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A NULL
    text counts as empty and has the end id only; repeated rows are each
    packed. Documents of the whole corpus are dealt to shards of about
    ``SHARD`` by the terms they share. Each shard has its own BM25 index, with
    term weights from the whole corpus.
    ``start`` counts the document's ids before the piece, ``offset`` those of
    the sequence. ``ids`` holds the piece's ids (32-bit, little-endian) if
    ``with_ids``; ``ids_crc32`` is their checksum. ``tokenizer_dir`` defaults
    to the environment variable TOKENIZER_DIR and must exist on every executor.
    """
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tokens = stored(rows.mapInPandas(lambda b: _tokens(b, ranks_path), "doc_id long, ids binary"), "packing-tokens")
    counted = tokens.select("ids").mapInPandas(_term_counts, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    held = np.zeros(1 << 16)
    held[counted["term"].to_numpy(np.int64)] = counted["n"].to_numpy()
    total = max(held[END], 1)
    idf = np.log(1 + (total - held + 0.5) / (held + 0.5))
    tree = _shard_tree(tokens, int(held[END]), idf)

    def deal(batches):
        for rows in batches:
            spread = [zlib.crc32(x, 0 if pd.isna(i) else int(i) & 0xFFFFFFFF) for i, x in zip(rows["doc_id"], rows["ids"], strict=True)]
            vectors = term_vectors([np.frombuffer(x, "<u2") for x in rows["ids"]], idf) if tree else None
            yield rows.assign(shard=tree.shard_of(vectors, np.array(spread, np.int64)) if tree else 0)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "ids"])
        ids, docs_in = group["doc_id"].to_numpy(), [np.frombuffer(x, "<u2") for x in group["ids"]]
        number, out = int(group["shard"].iloc[0]) << 32, defaultdict(list)
        for i, start, length, sequence, offset in pack_shard(docs_in, idf):
            piece = docs_in[i][start : start + length].astype("<u4").tobytes()
            values = (ids[i], start, length, zlib.crc32(piece), len(docs_in[i]), number + sequence, offset)
            for name, value in zip(columns, values, strict=False):
                out[name].append(value)
            if with_ids:
                out["ids"].append(piece)
        return pd.DataFrame(out)

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = ", ".join(f"{c} long" for c in columns) + ", ids binary" * with_ids
    return tokens.mapInPandas(deal, "doc_id long, ids binary, shard int").groupBy("shard").applyInPandas(pack, schema)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences."""
    return packed_documents(read_input(spark, tables_dir, "documents"), with_ids=False)
