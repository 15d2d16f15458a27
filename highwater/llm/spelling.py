"""Groups spelling variants: each rare word points to a frequent one that is a single edit away.

The vocabulary is an automaton that accepts its words. Composed with a
transducer that makes exactly one edit, and with the automaton again, it accepts
the pairs of words that are one edit apart. Such a pair agrees on the first or on
the last half of its letters. So words are dealt by these halves: each
partition builds the minimised automaton of what is left between the fixed
letters, and enumerates the pairs that start there. Partitions with many letters
are split the same way again, whatever their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highwater.llm.shared import stored

#: Letters between the fixed ones, over all words, above which a partition is split again.
LETTERS = 50_000
#: Rows that one task looks at together, on average.
BUCKET = 20_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column, shortest: int) -> Column:
    """Maximal runs of at least ``shortest`` letters (Latin, to U+00FF), A-Z in lower case; none for NULL."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))
    return F.transform(runs, lambda w: F.when(w.rlike("[A-Z]"), F.translate(w, _UPPER, _UPPER.lower())).otherwise(w))


class _Acceptor:
    """Minimal acyclic automaton of sorted distinct words; states count the words they accept.

    A word's position in the list is the sum of the words passed over on its way,
    so that no word is spelled out again.
    """

    def __init__(self, words: list[str]):
        self.final, self.arcs, self.size, known = [], [], [], {}

        def close(state) -> int:
            final, arcs = state
            key = (final, tuple(arcs))
            if key not in known:
                passed, out = int(final), {}
                for letter, target in arcs:
                    out[letter] = (target, passed)
                    passed += self.size[target]
                known[key] = len(self.arcs)
                self.final.append(final)
                self.arcs.append(out)
                self.size.append(passed)
            return known[key]

        way, last = [[False, []]], ""
        for word in [*words, ""]:
            same = 0
            for a, b in zip(word, last, strict=False):
                if a != b:
                    break
                same += 1
            while len(way) > same + 1:
                state = close(way.pop())
                way[-1][1].append((last[len(way) - 1], state))
            if word or not last:
                way += [[False, []] for _ in range(len(word) - same)]
                way[-1][0] = True
            last = word
        if words and words[0]:  # the closing empty word is none of the list
            way[0][0] = False
        self.start = close(way[0])

    def common(self, p: int, q: int, i: int, j: int) -> Iterator[tuple[int, int]]:
        """Positions of the endings that both states accept, from ``i`` and ``j`` on."""
        todo = [(p, q, i, j)]
        while todo:
            p, q, i, j = todo.pop()
            if p == q:
                yield from ((i + k, j + k) for k in range(self.size[p]))
                continue
            if self.final[p] and self.final[q]:
                yield i, j
            other = self.arcs[q]
            todo += [(t, other[c][0], i + n, j + other[c][1]) for c, (t, n) in self.arcs[p].items() if c in other]

    def one_edit_pairs(self, insert_at_end: bool) -> list[tuple[int, int]]:
        """Positions of all pairs of words that differ by exactly one letter, each pair once.

        Both words reach the same state before the edit. A letter inserted in a run
        of the same letter counts as inserted after the run. Without
        ``insert_at_end``, pairs with a letter added after the shorter word are left out.
        """
        found: list[list[tuple[int, int]]] = []
        for p, arcs in enumerate(self.arcs):  # targets come before the states that lead to them
            own = []
            for (s, i), (t, j) in combinations(arcs.values(), 2):
                own += self.common(s, t, i, j)
            for letter, (t, j) in arcs.items():
                if self.final[p] and self.final[t] and insert_at_end:
                    own.append((0, j))
                for c, (s, i) in arcs.items():
                    if c != letter and c in self.arcs[t]:
                        u, k = self.arcs[t][c]
                        own += self.common(s, u, i, j + k)
            for t, j in arcs.values():
                own += [(a + j, b + j) for a, b in found[t]] if j else found[t]
            found.append(own)
        return found[self.start]


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Both directions of each pair of near words within a partition's groups."""
    out = []
    rows = rows.sort_values("key")
    entries = zip(rows["key"], rows["shorter"], rows["head"], rows["tail"], rows["word"], rows["n"], strict=True)
    for _, group in groupby(entries, key=itemgetter(0)):
        group = list(group)
        if len(group) < 2:
            continue
        _, shorter, head, tail, _, _ = group[0]
        between = sorted((w[head : len(w) - tail], w, n) for *_, w, n in group)
        # With a fixed tail, a letter added just before it can also stand later: the group of that place has the pair.
        for i, j in _Acceptor([b[0] for b in between]).one_edit_pairs(insert_at_end=tail == 0):
            (_, x, n), (_, y, m) = between[i], between[j]
            if min(len(x), len(y)) == shorter:
                out += [(x, y, m), (y, x, n)]
    return pd.DataFrame(out, columns=["word", "near", "near_n"])


def _keyed(rows: DataFrame) -> DataFrame:
    """Adds the fixed letters of a row as ``key``: the first ``head`` and the last ``tail`` ones."""
    fixed = F.concat(F.substring("word", F.lit(1), F.col("head")), F.substring("word", F.length("word") - F.col("tail") + 1, F.col("tail")))
    return rows.withColumn("key", F.concat_ws(":", "shorter", "head", "tail", fixed))


def _halved(rows: DataFrame) -> DataFrame:
    """Two rows for each one: near words agree on the first or the last half of the letters left between."""
    half = F.floor((F.col("shorter") - F.col("head") - F.col("tail")) / 2).cast("int")
    first = F.struct((F.col("head") + half).alias("head"), F.col("tail").alias("tail"))
    last = F.struct(F.col("head").alias("head"), (F.col("shorter") - F.col("head") - half).alias("tail"))
    return rows.select("word", "n", "shorter", F.inline(F.array(first, last)))


def near_words(vocabulary: DataFrame, shortest: int) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of words that are one edit apart, in both directions.

    ``vocabulary`` has distinct ``word``s of at least ``shortest`` letters and their counts ``n``.
    """
    length = F.length("word")
    sizes = F.filter(F.array(length, length - 1), lambda s: s >= shortest)  # letters of the pair's shorter word
    left = _halved(vocabulary.select("word", "n", F.explode(sizes).alias("shorter"), F.lit(0).alias("head"), F.lit(0).alias("tail")))
    done = []
    while True:
        left = stored(_keyed(left), "spelling-groups")
        between = F.col("shorter") - F.col("head") - F.col("tail")
        large = left.where(between > 1).groupBy("key").agg(F.sum(between).alias("letters")).where(F.col("letters") > LETTERS).select("key")
        large = stored(large, "spelling-large-groups")
        if large.isEmpty():
            done.append(left)
            break
        done.append(left.join(large, "key", "left_anti"))
        left = _halved(left.join(large, "key", "left_semi"))
    rows = done[0]
    for more in done[1:]:
        rows = rows.unionByName(more)
    buckets = 1 + rows.count() // BUCKET
    bucket = F.pmod(F.xxhash64("key"), F.lit(buckets))
    return rows.groupBy(bucket.alias("bucket")).applyInPandas(_near_words, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The frequent form of each word, from a table with one row per occurrence of a ``word``.

    Takes words of at least ``shortest`` letters that occur ``least`` times or
    more; NULLs are skipped. Words are near if they differ by exactly one
    inserted, deleted or replaced letter. Columns: ``word``; ``form``, the near
    word with the largest count (ties: the smallest by code points) if that is at
    least ``ratio`` times the word's own, else NULL; ``root``, the last word
    reached by following forms; ``n``, ``n_near`` and ``form_n``, the counts of
    occurrences, of near words and of the form's occurrences. No rows give no rows.
    """
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    vocabulary = stored(counts, "spelling-vocabulary")
    pairs = near_words(vocabulary, shortest)
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    fits = -F.col("best.minus_n") >= F.col("n") * ratio
    forms = stored(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(fits, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(fits, -F.col("best.minus_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    hops = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio with each form, which bounds the way to the root; each join doubles the steps taken.
    largest, steps = forms.agg(F.max("n")).first()[0] or 0, 1
    while least * ratio ** (steps + 1) <= largest:
        further = hops.select(F.col("word").alias("root"), F.col("root").alias("next"))
        hops = stored(hops.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
        steps *= 2
    return forms.join(hops, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
