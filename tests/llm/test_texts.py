"""Quality counts, licenses and repeated passages against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from highwater.llm.licenses import Signature, license_labels, signatures
from highwater.llm.passages import deduplicated_passages, without_repeated_passages
from highwater.llm.quality import good_documents, judged_documents


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts(spark, docs, texts):
    odd = {300: "a b c d e f a b c d e g a b c d e", 301: "x\nx\n \n\nx # $$ <b>", 302: "q " * 40, 303: "1 2 3 4 5 " * 2 + "z" * 9}
    more = spark.createDataFrame([(i, t, None, None, 0, 0, None, None) for i, t in odd.items()], docs.schema)
    rows = judged_documents(docs.unionByName(more)).collect()
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows}
    assert got == {i: counts(t) for i, t in (texts | odd).items()}
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_outliers_are_rejected_and_ordinary_documents_stay(spark):
    # Made-up texts: plain ones of many lengths, and a few full of symbols.
    plain = [(i, " ".join(f"w{(i * 7 + k * k) % 997}ord" for k in range(30 + i % 90))) for i in range(400)]
    noisy = [(1000 + i, " ".join(f"w{(i * 7 + k * k) % 997}###$$$" for k in range(60))) for i in range(8)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in plain + noisy], "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r["doc_id"] for r in good_documents(docs).collect()}
    assert kept == {i for i, _ in plain}


def test_license_labels(spark):
    rows = {
        1: "Licensed under CC BY-NC 4.0.",
        2: "This is under the GNU General Public License, version 3. All rights reserved",
        3: "all rights\nreserved ALL RIGHTS RESERVED",
        4: "cc byte; general public licenses",
        5: None,
        6: "",
        7: "Released under the MIT License.",
    }
    got = {r["doc_id"]: r for r in license_labels(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    base = {i: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for i, r in got.items()}
    assert base == {
        1: (7, 1, 2, 2, "cc-by"), 2: (13, 2, 5, 10, "gpl,reserved"), 3: (6, 2, 0, 3, "reserved"), 4: (5, 0, None, None, ""),
        5: (0, 0, None, None, ""), 6: (0, 0, None, None, ""), 7: (5, 0, None, None, ""),
    }
    # The bare name inside a versioned one gives no label of its own.
    assert got[2]["labels"] == "gpl,gpl-3,reserved"
    assert got[1]["labels"] == "cc-by,cc-by-nc-4.0"
    assert got[7]["labels"] == "mit"
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_every_license_is_found_by_its_identifier(spark):
    identifiers = {
        "MIT": "mit", "MIT-0": "mit", "X11": "mit", "ISC": "isc", "Zlib": "zlib", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "0BSD": "bsd",
        "NCSA": "ncsa", "WTFPL": "wtfpl", "Unlicense": "unlicense", "MS-PL": "ms-pl", "MS-RL": "ms-rl", "BSL-1.0": "boost-1.0", "PSF-2.0": "psf-2.0",
        "Python-2.0": "psf-2.0", "GPL-2.0-or-later": "gpl-2.0", "LGPL-2.1-only": "lgpl-2.1", "AGPL-3.0-only": "agpl-3.0", "Apache-2.0": "apache-2.0",
        "MPL-2.0": "mpl-2.0", "LPPL-1.3c": "lppl-1.3", "CECILL-B": "cecill", "ODbL-1.0": "odbl-1.0", "OFL-1.1": "ofl-1.1", "PHP-3.01": "php-3.01",
        "MIT OR Apache-2.0": "apache-2.0,mit", "(Apache-2.0 OR MIT)": "apache-2.0,mit", "BSD-3-Clause AND ISC AND Zlib": "bsd,isc,zlib",
    }
    rows = [(i, f"// SPDX-License-Identifier: {x}\nint main() {{}}") for i, x in enumerate(identifiers)]
    got = license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {list(identifiers)[r["doc_id"]]: r["labels"] for r in got} == identifiers


def test_bsd_names_with_the_clauses_after_them(spark):
    names = ["BSD 3-Clause License", "BSD 2-Clause License", "3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "BSD three-clause license", "New BSD License", "BSD-style license"]
    got = license_labels(spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")).collect()
    assert {names[r["doc_id"]]: r["labels"] for r in got} == dict.fromkeys(names, "bsd")


def test_weaker_matches_inside_stronger_ones_are_suppressed(spark):
    rules = [Signature(1, "strong", "b", "a b c"), Signature(2, "inside", "b", "b c"), Signature(2, "across", "c", "c d"), Signature(3, "single", "d", "d")]
    texts = {1: "x a b c d", 2: "a b c b c", 3: "b c", 4: "a b c. a b c", 5: "d d"}
    got = license_labels(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), rules).collect()
    assert {r["doc_id"]: r["labels"] for r in got} == {1: "across,strong", 2: "inside,strong", 3: "inside", 4: "strong", 5: "single"}


def test_a_match_across_two_stronger_ones_counts(spark):
    rules = [Signature(1, "first", "a", "a b"), Signature(1, "second", "c", "c d"), Signature(2, "across", "b", "b c"), Signature(3, "inside", "c", "c")]
    texts = {1: "a b c d", 2: "a b. c d", 3: "a b x c d", 4: None}
    got = license_labels(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), rules)
    assert {r["doc_id"]: r["labels"] for r in got.collect()} == {1: "across,first,second", 2: "across,first,second", 3: "first,second", 4: ""}
    assert license_labels(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_hold_their_keyword_rule():
    rules = signatures()
    assert len(rules) > 200
    assert [r.rank for r in rules] == sorted(r.rank for r in rules)
    assert all(re.compile(r.pattern) for r in rules)


def test_repeated_passages(spark):
    passage = ". ".join(" ".join(f"p{i}x{k}" for k in range(8)) for i in range(8)) + "."
    rows = {1: f"First own words here. {passage}", 2: f"Other text. {passage} And an end.", 3: "Short line.\nOwn three.", 4: "Short line.\nOwn four.", 5: None, 6: ""}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows.items()], "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: r for r in deduplicated_passages(docs).collect()}
    assert {i: r["text"] for i, r in got.items()} == rows | {2: "Other text. And an end."}
    (span,) = got[2]["removed"]
    assert rows[2][span["start"] : span["end"]].strip() == passage
    assert without_repeated_passages(docs).columns == docs.columns


def test_passages_go_where_their_edges_differ_and_short_lines_stay(spark):
    words = [f"r{k}{'.' if k % 20 == 19 else ''}" for k in range(70)]
    line = "This line of twelve words stands in more than one of them."
    rows = {
        1: f"Start {' '.join(words)} end.\n{line}\nOwn one.",
        2: f"Another start {' '.join(words[5:60])} goes on otherwise.\n{line}\nOwn two.",
        3: f"Too short {' '.join(words[25:55])} to go.",
        4: "spam " * 120 + "end",
    }
    got = {r["doc_id"]: r["text"] for r in deduplicated_passages(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    assert got == rows | {2: f"Another start goes on otherwise.\n{line}\nOwn two.", 4: "spam " * 50 + "end"}


def test_a_passage_repeated_in_one_text_stays_once(spark):
    passage = ". ".join(" ".join(f"q{i}x{k}" for k in range(8)) for i in range(8)) + "."
    docs = spark.createDataFrame([(1, f"{passage}\nBetween them.\n{passage}\nEnd."), (2, "End.")] * 2, "doc_id long, text string")
    got = {(r["doc_id"], r["text"]) for r in deduplicated_passages(docs).collect()}
    assert got == {(1, f"{passage}\nBetween them.\nEnd."), (2, "End.")}


def test_a_line_of_most_documents_is_found_in_all(spark):
    # Frequent and rare repeats take different joins; both must be removed.
    common, rare = (" ".join(f"{w}{k}" for k in range(45)) + "." for w in "cr")
    rows = [(i, f"{common}\nOwn {i}.") for i in range(60)] + [(i, f"{rare}\n" + "\n".join(f"Own {i} {k}" for k in range(2000))) for i in (100, 101)]
    got = {r["doc_id"]: r["text"] for r in deduplicated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i, t in got.items() if common in t] == [0] and [i for i, t in got.items() if rare in t] == [100]


def test_repeated_sequences_match_brute_force(spark):
    # Texts without sentence ends are single units, so only sequences of 50 words and whole copies count.
    pick = random.Random(9)
    shared = [[f"s{k}x{i}" for i in range(120)] for k in range(3)]
    texts = {}
    for i in range(40):
        words = [f"d{i}w{k}" for k in range(pick.randint(1, 60))]
        for _ in range(pick.randint(0, 2)):
            passage, start = pick.choice(shared), pick.randint(0, 60)
            at = pick.randint(0, len(words))
            words[at:at] = passage[start : start + pick.randint(40, 70)]
        texts[i] = words
    texts |= {50: texts[3], 51: texts[3], 52: ["two", "words"], 53: ["two", "words"]}
    seen, want = set(), {}
    for i, words in sorted(texts.items()):
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen or w in windows[: max(0, k - 49)] for j in range(50)}
        seen |= set(windows)
        if len(words) >= 40 and any(texts[j] == words for j in texts if j < i):
            gone = set(range(len(words)))
        want[i] = [w for k, w in enumerate(words) if k not in gone]
    docs = spark.createDataFrame([(i, " ".join(w), "x") for i, w in texts.items()], "doc_id long, text string, _id string")
    assert {r["doc_id"]: r["text"].split() for r in deduplicated_passages(docs).collect()} == want
    cut = without_repeated_passages(docs.withColumn("n_chars", F.length("text").cast("long")))
    assert cut.columns == [*docs.columns, "n_chars"] and {r["doc_id"] for r in cut.collect()} == {i for i, w in want.items() if w}


def test_no_texts_have_no_passages(spark):
    assert deduplicated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
