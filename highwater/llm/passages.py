"""Removal of passages that repeat across a corpus, by hashes of lines, sentences and word sequences."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.llm.shared import read_input, stored

#: Words that a run of repeated units must hold to be removed.
LEAST_WORDS = 40
#: Repeated sequences of so many words are removed wherever they start and end.
PASSAGE = 50
#: Two equal passages share the least hash of their parts of so many words.
PART = 25
#: A unit ends with a line, or with a sentence inside it.
UNIT_END = re.compile(r"[.!?…。] |\n")
#: A digest is frequent if it makes up more than one in so many units. There are fewer frequent
#: digests than this number, so they can be sent to all tasks.
FREQUENT = 1000
#: Rows that a task hands on at a time.
ROWS = 200_000
_MARKS = ".,;:!?\"'()[]"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = " .,;:!?\"'()[]…。"


def unit_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each line or sentence; together they cover the text."""
    ends = [m.end() for m in UNIT_END.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return list(zip([0, *ends], ends))


def _digest(unit: str) -> int:
    """Hash of a unit without case, spacing and outer punctuation; 0 if nothing is left."""
    words = unit.lower().strip(_EDGES + "\n\t\r").split()
    return xxhash.xxh3_64_intdigest(" ".join(words).encode("utf-8", "surrogatepass")) - (1 << 63) if words else 0


def _units(batches):
    for rows in batches:
        ids, places, digests, again = [], [], [], []
        for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
            seen = set()
            for i, (a, b) in enumerate(unit_spans(text)):
                if digest := _digest(text[a:b]):
                    ids.append(doc_id)
                    places.append(i)
                    digests.append(digest)
                    again.append(digest in seen)
                    seen.add(digest)
        columns = {"doc_id": (ids, "int64"), "unit": (places, "int32"), "digest": (digests, "int64"), "again": (again, "bool")}
        yield pd.DataFrame({name: pd.Series(values, dtype=kind) for name, (values, kind) in columns.items()})


def _sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` items from each place on."""
    if n == 1:
        return hashes
    half = _sequences(hashes, n // 2)
    out = half[: max(len(half) - n // 2, 0)] * np.uint64(0x9E3779B97F4A7C15) + half[n // 2 :]
    if n % 2:
        out = out[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[n - 1 :]
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def _parts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all parts of a text, and the least one in each of its passages."""
    words = text.lower().encode("utf-8", "surrogatepass").translate(None, _MARKS.encode()).split()
    if len(words) < PASSAGE:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    parts = _sequences(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), PART)
    least, width = parts, 1
    while width < PASSAGE - PART + 1:
        step = min(width, PASSAGE - PART + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return parts, least


def _table(ids: list, columns: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """Rows of ``doc_id``, ``unit``, ``digest`` and ``again`` from the last three of each document."""
    unit, digest, again = zip((np.empty(0, np.int32), np.empty(0, np.uint64), np.empty(0, bool)), *columns, strict=True)
    doc_id = np.repeat(np.array(ids, np.int64), [len(c[0]) for c in columns])
    return pd.DataFrame({"doc_id": doc_id, "unit": np.concatenate(unit).astype(np.int32), "digest": np.concatenate(digest).view(np.int64), "again": np.concatenate(again)})


def _in_portions(batches, found_in, *columns: str):
    """Tables of what ``found_in`` gives for each document, of about ``ROWS`` rows: one batch may repeat one long text."""
    for rows in batches:
        ids, out, held = [], [], 0
        for doc_id, *values in zip(rows["doc_id"], *[rows[c] for c in columns], strict=True):
            ids.append(doc_id)
            out.append(found_in(*values))
            held += len(out[-1][0])
            if held >= ROWS:
                yield _table(ids, out)
                ids, out, held = [], [], 0
        yield _table(ids, out)


def _least_parts(text: str):
    """Each least part of a text; ``again`` if the text has it more than once. ``unit`` is the text's own hash, to tell copies."""
    parts, least = _parts(text)
    found = np.unique(least)
    place = np.searchsorted(found, parts)
    held = place < len(found)
    held[held] = found[place[held]] == parts[held]
    own = xxhash.xxh32_intdigest(text.encode("utf-8", "surrogatepass")) >> 1
    return np.full(len(found), own), found, np.bincount(place[held], minlength=len(found)) > 1


def _passages(text: str, digests: np.ndarray):
    """Each passage whose least part is repeated; ``again`` if the text has it before, without overlap."""
    parts, least = _parts(text)
    at = np.flatnonzero(np.isin(least, np.asarray(digests, np.int64).view(np.uint64)))
    both = np.stack([parts[at], parts[at + PART]])
    digest = _sequences(both.T.reshape(-1), 2)[::2] if len(at) else np.empty(0, np.uint64)
    _, first, same = np.unique(digest, return_index=True, return_inverse=True)
    return at, digest, at - at[first][same] >= PASSAGE


def passage_spans(text: str, starts: list[int]) -> list[tuple[int, int]]:
    """Spans of ``text`` covered by the passages that start at the given words."""
    if not starts:
        return []
    words = [m.span() for m in _WORD.finditer(text) if m.group().strip(_MARKS)]
    runs: list[list[int]] = []
    for start in sorted(starts):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = start + PASSAGE
        else:
            runs.append([start, start + PASSAGE])
    spans = []
    for first, last in runs:
        begin, after = words[first][0], words[last - 1][1]
        end = words[last][0] if last < len(words) else len(text)
        if "\n" in text[after:end] and text[:begin].rstrip(" \t")[-1:] not in ("", "\n"):
            end = after  # what stands before the passage keeps its line end
        spans.append((begin, end))
    return spans


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            a, b = out[-1][0], max(b, out.pop()[1])
        out.append((a, b))
    return out


def repeated_spans(text: str, repeated: set[int], least_words: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Spans of ``text`` to remove: runs of ``repeated`` units that hold ``least_words`` words or more.

    Blank units neither end nor start a run.
    """
    spans, run, words = [], None, 0
    for i, (a, b) in enumerate([*unit_spans(text), (len(text), len(text))]):
        n = len(text[a:b].split())
        if i in repeated:
            run, words = (run[0] if run else a, b), words + n
        elif n or a == len(text):
            if run and words >= least_words:
                spans.append(run)
            run, words = None, 0
    return spans


def _without_repeats(batches, least_words: int):
    for rows in batches:
        texts, removed = [], []
        for text, units, starts, copy in zip(rows["text"], rows["units"], rows["starts"], rows["copy"], strict=True):
            spans = []
            if text and copy is True:
                spans = repeated_spans(text, set(range(len(unit_spans(text)))), least_words)
            elif text and units is not None:
                spans = _merged([*repeated_spans(text, set(units), least_words), *passage_spans(text, list(starts))])
            at, kept = 0, []
            for a, b in spans:
                kept.append(text[at:a])
                at = b
            texts.append("".join([*kept, text[at:]]).rstrip() if spans else text)
            removed.append([{"start": a, "end": b} for a, b in spans])
        yield pd.DataFrame({"doc_id": rows["doc_id"], "text": texts, "removed": removed})


def _with_firsts(units: DataFrame, firsts: DataFrame) -> DataFrame:
    """The ``units`` whose digest is in ``firsts``, with its ``first`` document.

    Frequent units meet their first document in a broadcast join, so that a
    line found in a third of all documents doesn't fill one task.
    """
    frequent = F.col("n") * FREQUENT > units.count()
    marked = units.join(F.broadcast(firsts.where(frequent).select("digest", "first")), "digest", "left")
    others = marked.where("first is null").drop("first").join(firsts.where(~frequent).select("digest", "first"), "digest")
    return marked.where("first is not null").unionByName(others)


def _repeated_passages(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """``doc_id`` and first word (``unit``) of every passage that an earlier place has, but for whole ``copies``.

    Only passages whose least part is repeated, in a different text or in the
    same, can be repeated themselves. So few of all passages are compared, and
    none is missed.
    """
    schema = "doc_id long, unit int, digest long, again boolean"
    parts = stored(texts.mapInPandas(lambda b: _in_portions(b, _least_parts, "text"), schema), "passage-parts")
    firsts = parts.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.min("unit").alias("text"), F.max("unit").alias("other"), F.max("again").alias("again"), F.count("*").alias("n")
    )
    firsts = stored(firsts.where("text < other or again").select("digest", "first", "n"), "passage-part-firsts")
    digests = _with_firsts(parts, firsts).groupBy("doc_id").agg(F.collect_set("digest").alias("digests")).join(copies, "doc_id", "left_anti")
    passages = texts.join(digests, "doc_id").mapInPandas(lambda b: _in_portions(b, _passages, "text", "digests"), schema)
    return _repeated_units(stored(passages, "passage-sequences"))


def _later_copies(texts: DataFrame) -> DataFrame:
    """``doc_id`` of every text that an earlier document has as a whole."""
    hashed = texts.select("doc_id", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("bytes"))
    firsts = hashed.groupBy("hash", "bytes").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return hashed.join(firsts, ["hash", "bytes"]).where("doc_id > first").select("doc_id").distinct()


def _repeated_units(units: DataFrame) -> DataFrame:
    """``doc_id`` and ``unit`` of every unit that an earlier document, or an earlier place of its own, has."""
    firsts = units.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    firsts = stored(firsts.where("first < last").select("digest", "first", "n"), "passage-firsts")
    later = _with_firsts(units, firsts).where("doc_id != first")
    return later.select("doc_id", "unit").unionByName(units.where("again").select("doc_id", "unit"))


def deduplicated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``text`` without passages seen earlier, and the ``removed`` spans.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Texts are cut into lines and sentences, which are compared by a hash of
    their words. Units rank by doc_id, then by place in the text: the first
    one stays. Of the others, runs with ``least_words`` words or more are removed;
    common lines and notices shorter than that stay. Any sequence of ``PASSAGE``
    words that an earlier place has is removed too, also if it starts or ends
    inside a sentence. ``removed`` gives the spans as character offsets in the
    original text. A NULL text stays NULL and an empty one empty; rows that repeat
    a doc_id count as one document, and a row without doc_id is left as it is. No
    rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = docs.where("doc_id is not null and text is not null")
    copies = stored(_later_copies(texts), "passage-copies")
    units = stored(texts.mapInPandas(_units, "doc_id long, unit int, digest long, again boolean"), "passage-units")
    found = _repeated_units(units).withColumn("start", F.lit(None).cast("int"))
    found = found.unionByName(_repeated_passages(texts, copies).select("doc_id", F.lit(None).cast("int").alias("unit"), F.col("unit").alias("start")))
    found = found.join(copies, "doc_id", "left_anti").withColumn("copy", F.lit(False))
    found = found.unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    repeats = found.groupBy("doc_id").agg(F.collect_set("unit").alias("units"), F.collect_set("start").alias("starts"), F.max("copy").alias("copy"))
    return docs.join(repeats, "doc_id", "left").mapInPandas(
        lambda b: _without_repeats(b, least_words), "doc_id long, text string, removed array<struct<start:int,end:int>>"
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages seen earlier."""
    return deduplicated_passages(read_input(spark, tables_dir, "documents"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` counted anew; texts left blank are dropped."""
    cut = deduplicated_passages(docs).where(F.size("removed") > 0).select("doc_id", "text").alias("c")
    joined = docs.alias("d").join(cut, F.col("d.doc_id") == F.col("c.doc_id"), "left").where("c.text is null or c.text rlike '[^\\\\s]'")
    n_chars = F.when(F.col("c.doc_id").isNull(), F.col("d.n_chars")).otherwise(F.char_length("c.text")).cast("long")
    new = {"text": F.coalesce("c.text", "d.text"), "n_chars": n_chars}
    return joined.select(*[new.get(c, F.col(f"d.`{c}`")).alias(c) for c in docs.columns])
