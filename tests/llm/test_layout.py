"""Shards, mixes, packed sequences, neighbours, articles and urls on small inputs."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from highwater.llm.articles import main_text
from highwater.llm.components import connected_components
from highwater.llm.mixing import document_mix, source_targets
from highwater.llm.neighbours import nearest_vectors
from highwater.llm.packing import SHARD, WINDOW, packed_documents
from highwater.llm.sharding import byte_balanced_shards
from highwater.llm.urls import DAMPING, ROUNDS, host_edges, judged_urls, propagate


def test_shards_are_balanced_and_gapless(spark):
    rows = spark.range(5000).select("id", (F.pmod(F.xxhash64("id"), F.lit(90)) + 8).alias("bytes"), F.lit(1).alias("total"))
    out = byte_balanced_shards(rows, ["id"], "bytes", 24).toPandas()
    sums = out.groupby("shard")["bytes"].sum()
    assert len(out) == 5000 and len(sums) == 24 and sums.max() - sums.min() <= 2 * 97
    assert out.sort_values("id")["shard"].is_monotonic_increasing
    for _, part in out.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert byte_balanced_shards(rows.limit(0), ["id"], "bytes", 24).count() == 0


def test_targets_fill_up_to_the_limit(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 300}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 1.5, 2.0)
    target = {r["source"]: r["target"] for r in got.collect()}
    weight, left, want = {"a": 5, "b": 2, "c": 1, None: 5}, 1.5 * 1810, {}
    while over := [s for s in sizes if s not in want and left * weight[s] / sum(w for k, w in weight.items() if k not in want) >= 2 * sizes[s]]:
        for s in over:
            want[s] = 2.0 * sizes[s]
        left = 1.5 * 1810 - sum(want.values())
    rest = sum(w for k, w in weight.items() if k not in want)
    want |= {s: left * weight[s] / rest for s in sizes if s not in want}
    assert all(abs(target[s] - want[s]) < 1e-6 for s in sizes)


def test_mix_meets_targets_and_repeats(docs):
    first, again = (sorted(map(tuple, document_mix(docs).collect()), key=str) for _ in range(2))
    assert first == again and len(first) == docs.count()
    taken, target = defaultdict(int), {}
    for _, source, size, _, due, copies in first:
        assert 0 <= copies <= 2
        taken[source] += size * copies
        target[source] = due
    assert all(abs(taken[s] - target[s]) <= 0.5 * max(r[2] for r in first if r[1] == s) + 1 for s in target)


def test_packing_is_an_exact_round_trip(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in packed_documents(docs).collect():
        assert zlib.crc32(r["ids"]) == r["ids_crc32"]
        pieces[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]][r["offset"]] = r["length"]
    for i, text in texts.items():
        ids = [x for start in sorted(pieces[i]) for x in pieces[i][start]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        at = 0
        for offset in sorted(parts):
            assert offset == at
            at += parts[offset]
        assert at <= WINDOW
    assert sum(sum(p.values()) < WINDOW for p in sequences.values()) <= 1
    assert packed_documents(docs.limit(0)).count() == 0


def test_packing_finds_related_documents_in_the_whole_corpus(spark):
    # Made-up texts on 40 subjects, four times what one index holds; a quarter are copies of one text.
    pick = random.Random(7)
    words = [["".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") for _ in range(4)) for _ in range(30)] for _ in range(40)]
    subject = {i: i % 40 for i in range(4 * SHARD)}
    rows = [(i, "one text in many copies" if i % 4 == 0 else " ".join(pick.choices(words[s], k=40))) for i, s in subject.items()]
    pieces = packed_documents(spark.createDataFrame(rows, "doc_id long, text string"), with_ids=False).toPandas()
    pieces["shard"] = pieces["sequence_id"] // (1 << 32)
    sizes = pieces.groupby("shard")["doc_id"].nunique()
    assert len(sizes) >= 4 and sizes.max() <= 2 * SHARD and sizes.sum() >= len(rows)
    own = pieces[pieces["doc_id"] % 4 != 0].assign(subject=lambda p: p["doc_id"].map(subject))
    spread = own.groupby(["subject", "shard"]).size().groupby("subject").agg(lambda n: n.max() / n.sum())
    assert spread.mean() > 0.8


def test_nearest_vectors_match_a_full_scan(spark):
    pick = random.Random(3)
    vectors = {i: [pick.randint(-4, 4) for _ in range(6)] for i in range(300)}
    rows = [*vectors.items(), (1000, None), (1001, [1, None])]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, v array<long>"), "vec_id % 50 = 0", 5)
    want = set()
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)}
    assert set(map(tuple, got.collect())) == want


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    got = dict(map(tuple, connected_components(edges).collect()))
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body class="has-sidebar"><header>Site</header>
    <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div><div id=main><h1>Head &amp; line</h1><p>One  <b>two</b>
    three<p>Four &lt;five&gt;<br>six<ul><li>a<li>b</ul></div><aside>More</aside><form>Name<input></form>
    <section class="comments"><p>First!</p></section><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "Head & line\nOne two three\nFour <five> six\na\nb"
    assert [main_text(x) for x in (None, "", "<p>", "plain text", "<")] == ["", "", "", "plain text", "<"]


def test_density_finds_the_article_where_no_name_tells():
    prose = [" ".join(f"w{k}x{i}" for i in range(40)) for k in range(4)]
    links, letters, footer = "<div><a href=/>Home</a> <a href=/n>News</a></div>", "<div><div>Get our letters</div></div>", "<div>2020 The Paper</div>"
    page = f"<body>{links}<div><h1>Title</h1><p>{prose[0]}</p><p>Short one.</p><p>{prose[1]}</p></div>{letters}{footer}</body>"
    assert main_text(page).split("\n") == ["Title", prose[0], "Short one.", prose[1]]
    halves = [f"<div><p>{a}</p><p>{b}</p></div>" for a, b in (prose[:2], prose[2:])]
    assert main_text(f"<body>{links}<h1>Title</h1><div>{''.join(halves)}</div>{footer}").split("\n") == ["Title", *prose]
    # A tag alone doesn't make an article.
    assert main_text(f"<body><article>Read more</article><div><p>{prose[0]}</p><p>{prose[1]}</p></div>").split("\n") == prose[:2]


def test_distrust_stops_at_registered_domains(spark):
    hosts = ["good.co.uk", "www.good.co.uk", "bad.co.uk", "a.github.io", "x.firm.net", "firm.net"]
    edges = host_edges(spark.createDataFrame([(h, "") for h in hosts], "host string, html string")).collect()
    assert {(r["src"], r["dst"]) for r in edges if r["src"] < r["dst"]} == {("good.co.uk", "www.good.co.uk"), ("firm.net", "x.firm.net")}


def test_trust_matches_a_plain_power_iteration(spark):
    pick = random.Random(4)
    links = {(f"h{pick.randrange(12)}", f"h{pick.randrange(12)}"): float(pick.randint(1, 5)) for _ in range(40)}
    seeds = {"h1": 0.75, "h2": 0.25}
    got = propagate(spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "src string, dst string, links double"), spark.createDataFrame(list(seeds.items()), "host string, seed double"))
    out, rank = defaultdict(float), dict(seeds)
    for (a, _), n in links.items():
        out[a] += n
    for _ in range(ROUNDS):
        moved = defaultdict(float, {h: (1 - DAMPING) * s for h, s in seeds.items()})
        for (a, b), n in links.items():
            moved[b] += DAMPING * rank.get(a, 0.0) * n / out[a]
        rank = moved
    found = {r["host"]: r["score"] for r in got.collect()}
    assert all(abs(found.get(h, 0.0) - s) < 1e-9 for h, s in rank.items()) and set(found) <= set(rank)


def test_url_rules(spark):
    urls = {
        1: "http://A.Example.ORG/es/1?x", 2: "https://x.example.org/en/19#a", 3: "http://b.com/fr/", 4: "http://b.com/de/1", 5: None,
        6: "nothing", 7: "http://org", 8: "http://x.org/", 9: "http://b.com/en/2",
    }
    got = judged_urls(spark.createDataFrame([(i, u, "") for i, u in urls.items()], "page_id long, url string, html string"))
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got.collect()}
    assert found[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[2] == ("x.example.org", "/en/19", "example.org/en/1", "block")
    assert found[3][2:] == ("com/fr/", "allow") and found[4][2:] == ("com/de/", "block")
    assert found[5] == found[6] == ("", "", None, "allow")
    assert found[7] == ("org", "", None, "allow") and found[8][2:] == ("org/", "allow")
    assert found[9][2] is None and found[9][3] in ("allow", "block")
