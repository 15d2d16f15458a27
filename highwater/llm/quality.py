"""Text statistics per document and robust multivariate outlier rejection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.llm.shared import BLANK, read_input, stored, words_of

#: Words in a window that counts as repeated when it occurs twice in a text.
WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
#: Statistics compared between documents, with the least spread that each is taken to have.
#: The floor keeps a group whose documents agree in one statistic from rejecting small differences.
SPREAD_FLOORS = {"length": 1.5, "word_length": 0.15, "symbols": 0.5, "repetition": 0.75}
#: Each group's estimate counts as many further rows distributed like its language, and each language's
#: as many distributed like the whole corpus. A small group so leans on its language, without a step at any size.
PRIOR_ROWS = 100
#: Squared distance beyond which a document is an outlier: one normal document in a thousand
#: exceeds it with four statistics, fewer with the floors above.
MAX_DISTANCE = 18.5
#: Up to so many groups, their figures are sent to all tasks, and a large group's rows stay spread out.
SENT_GROUPS = 200_000
STEPS = 3
CORE_SHARE = 0.75


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Word, symbol, line and repetition counts of ``docs.text``, next to the columns in ``keep``.

    A NULL or blank text counts 0 everywhere. ``n_repeat_words`` counts the
    words that lie in a window of five words found twice or more in the text.
    Windows are compared by hash; only texts with a repeated window are sorted.
    """
    text, n = F.coalesce(F.col("text"), F.lit("")), F.size("_words")
    out = docs.select(*keep, text.alias("_text"), words_of(F.col("text")).alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    out = out.select(
        *keep,
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    starts = F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]))
    stats = [*keep, "n_words", "word_chars", "n_symbols"]
    out = out.select(
        *stats,
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("n_words") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")).alias("_windows"),
    )
    stats.append("n_dup_lines")
    by_hash = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.select(*stats, F.when(repeats, by_hash).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")).alias("_sorted"))

    def in_pair(entry: Column, j: Column) -> Column:
        same = lambda other: F.coalesce(F.get("_sorted", other)["h"] == entry["h"], F.lit(False))
        return F.when(same(j - 1) | same(j + 1), entry["i"])

    places = F.array_sort(F.array_compact(F.transform("_sorted", in_pair)))
    out = out.select(*stats, places.alias("_places"))
    covered = F.transform("_places", lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", j + 1) - p, F.lit(WINDOW))))
    return out.select(*stats, F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long").alias("n_repeat_words"))


def _measures() -> dict[str, Column]:
    """Statistics brought to scales on which ordinary documents spread evenly."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "length": F.log1p("n_words"),
        # Twenty words of five letters are added: a short text says little about its word length.
        "word_length": F.log((chars + 100) / (words + 20)),
        "symbols": F.log(0.01 + F.col("n_symbols") / chars),
        "repetition": F.log(0.05 + F.col("n_repeat_words") / words),
    }


def _with_groups(stats: DataFrame) -> DataFrame:
    """Adds ``_group`` (language and source) and ``_lang_group`` (language) as numbers; NULLs are groups of their own."""
    named = lambda *keys: F.xxhash64(*[F.coalesce(F.concat(F.lit("="), k), F.lit("")) for k in keys])
    return stats.withColumns({"_group": named("lang", "source"), "_lang_group": named("lang")})


def _sent(values: DataFrame, groups: int) -> DataFrame:
    """``values``, one row per group, to be sent to all tasks unless there are too many groups."""
    return F.broadcast(values) if groups <= SENT_GROUPS else values


def _with_prior(groups: DataFrame, values: list[str]) -> DataFrame:
    """Draws the averages ``values`` of each group towards those of its language, and these towards the whole corpus.

    ``groups`` has ``_group``, ``_lang_group`` and the number ``n`` of rows behind each average.
    """
    pooled = [(F.sum(F.col("n") * F.col(v)) / F.sum("n")).alias(f"_{v}") for v in values]
    top = groups.agg(*pooled).first()
    toward = lambda own, rows, prior: (rows * own + PRIOR_ROWS * prior) / (rows + PRIOR_ROWS)
    langs = groups.groupBy("_lang_group").agg(F.sum("n").alias("_n"), *pooled)
    langs = langs.select("_lang_group", *[toward(F.col(f"_{v}"), F.col("_n"), F.lit(top[f"_{v}"])).alias(f"_{v}") for v in values])
    return groups.join(langs, "_lang_group").select("_group", *[toward(F.col(v), F.col("n"), F.col(f"_{v}")).alias(v) for v in values])


def _whitening(core: DataFrame) -> DataFrame:
    """Per group, the mean and the inverse Cholesky factor of the covariance of the core rows."""
    names, d = list(SPREAD_FLOORS), len(SPREAD_FLOORS)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = {f"m{i}": F.avg(a) for i, a in enumerate(names)} | {f"c{i}{j}": F.avg(F.col(names[i]) * F.col(names[j])) for i, j in pairs}
    moments = core.groupBy("_group", "_lang_group").agg(F.count("*").alias("n"), *[c.alias(v) for v, c in sums.items()])
    out = _with_prior(stored(moments, "quality-moments"), list(sums))
    out = out.withColumns({f"c{i}{j}": F.col(f"c{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}") for i, j in pairs})
    for i, j in pairs:
        rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        if i == j:
            rest = F.sqrt(F.greatest(rest, F.lit(0.0)) + SPREAD_FLOORS[names[i]] ** 2)
        else:
            rest = rest / F.col(f"l{j}{j}")
        out = out.withColumn(f"l{i}{j}", rest)
    return out.select("_group", *[f"m{i}" for i in range(d)], *[f"l{i}{j}" for i, j in pairs])


def _distance(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance ``distance`` of each row to its group's fit."""
    names, joined = list(SPREAD_FLOORS), rows.join(fit, "_group", "left")
    for i, name in enumerate(names):
        z = F.col(name) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"z{i}", z / F.col(f"l{i}{i}"))
    return joined.select(*rows.columns, sum((F.col(f"z{i}") ** 2 for i in range(len(names))), F.lit(0.0)).alias("distance"))


def robust_distances(rows: DataFrame, steps: int = STEPS, core_share: float = CORE_SHARE) -> DataFrame:
    """Adds each row's squared distance to its group's minimum-covariance-determinant estimate.

    ``rows`` has ``_group``, ``_lang_group`` and the statistics named in
    ``SPREAD_FLOORS``. The first core is the rows nearest to the group's medians.
    Medians, means and covariances of a group lean on its language as set by
    ``PRIOR_ROWS``, the less the more rows it has. Each concentration
    step fits mean and covariance to the core and then takes the nearest
    ``core_share`` of the rows as the new core, which never raises the
    determinant. Only sums and quantile sketches per group are gathered.
    """
    names, groups = list(SPREAD_FLOORS), rows.select("_group").distinct().count()
    medians = rows.groupBy("_group", "_lang_group").agg(F.count("*").alias("n"), *[F.percentile_approx(a, 0.5, 10000).alias(f"q_{a}") for a in names])
    medians = _with_prior(stored(medians, "quality-medians"), [f"q_{a}" for a in names])
    centred = sum((((F.col(a) - F.col(f"q_{a}")) / SPREAD_FLOORS[a]) ** 2 for a in names), F.lit(0.0))
    ranked = rows.join(_sent(medians, groups), "_group").select(*rows.columns, centred.alias("distance"))
    for step in range(steps):
        limits = ranked.groupBy("_group").agg(F.percentile_approx("distance", core_share, 10000).alias("_limit"))
        core = ranked.join(_sent(limits, groups), "_group").where(F.col("distance") <= F.col("_limit"))
        fit = stored(_whitening(core), "quality-fit")
        ranked = _distance(rows, _sent(fit, groups))
    return ranked


def judged_documents(docs: DataFrame) -> DataFrame:
    """Text statistics and the verdict ``kept`` for each row of ``docs``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored and repeated rows are judged each. A text fails the base rule
    (``base_failed``) with under 10 words or with over 20% repeated words.
    The rest are measured against all documents of their language and source
    that pass the base rule, and rejected as outliers in how long they are, how
    long their words are, and how many symbols and repetitions they hold.
    NULL languages and sources are groups of their own. An empty table gives no rows.
    """
    words = F.col("n_words")
    failed = (words < 10) | (100 * F.col("n_repeat_words") > 20 * words)
    stats = text_statistics(docs, ["doc_id", "lang", "source"]).withColumn("base_failed", failed)
    stats = stored(stats, "quality-statistics")
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    passing = stats.where(~F.col("base_failed")).select(*counts, "lang", "source", *[c.alias(a) for a, c in _measures().items()])
    grouped = stored(_with_groups(passing).select(*counts, "_group", "_lang_group", *SPREAD_FLOORS), "quality-groups")
    near = robust_distances(grouped).select(*counts, "distance", (F.col("distance") <= MAX_DISTANCE).alias("kept"))
    rest = stats.where("base_failed").select(*counts, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return near.unionByName(rest)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text statistics and verdict."""
    judged = judged_documents(read_input(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with unchanged columns."""
    kept = judged_documents(docs).where("kept").select("doc_id").distinct()
    return docs.alias("docs").join(kept.alias("kept"), F.expr("docs.doc_id <=> kept.doc_id"), "left_semi")
