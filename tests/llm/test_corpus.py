"""Toxicity, page extraction, source mixing, nearest neighbours, quality rules and the pipeline."""

from __future__ import annotations

import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockflow.llm.extraction import extract_main_text, main_text
from stockflow.llm.mixing import mix_sources
from stockflow.llm.nearest import nearest_neighbours
from stockflow.llm.quality import judge_quality, with_counts
from stockflow.llm.toxicity import ToxicityModel, ToxicityScorer, Trie, fit_toxicity, score_toxicity

# Made up for the test: mild insults in quotation marks and misspelled.
MODEL = ToxicityModel({"moron": 6.0, "idiot": 6.0}, {"moron": 4.0, "idiot": 4.0}, (1.0, 1.0, -0.5, -2.0))


def test_automaton_finds_words_within_one_edit():
    trie = Trie(["idiot", "moron", "scum"])
    assert trie.stem_of("idiotic") == "idiot"
    for word in ("idot", "idiots", "ldiot", "idxiot", "idiox", "diot", "xidiot"):
        assert trie.near(word) == "idiot", word
    for word in ("scun", "scm", "sxcum", "cum"):
        assert trie.near(word) == "scum", word
    for word in ("idoit", "idi", "sucm", "riot", ""):
        assert trie.near(word) is None, word


def test_quotation_counts_less():
    scorer = ToxicityScorer(MODEL)
    plain, quoted, clean = map(scorer.score, ("what a moron you are", 'they wrote "what a moron" there', "a fine day"))
    assert plain > quoted > clean
    assert scorer.score("what a mor0n you are") > clean


def test_held_out_toxic_texts_are_found(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels, F.pmod("doc_id", F.lit(3)) != 0)
    found = (score_toxicity(docs, model, keep=["doc_id"]).select("row.doc_id", "toxic").join(labels.withColumnRenamed("toxic", "y"), "doc_id")
             .where("doc_id % 3 = 0").groupBy("y").agg(F.avg(F.col("toxic").cast("int")).alias("share")).collect())
    share = {r["y"]: r["share"] for r in found}
    assert share[1] > 0.9 and share[0] < 0.02


def test_toxicity_of_odd_rows(corpus, nothing, spark):
    labels = spark.createDataFrame([(None, 1), (7, None), (7, 1)], "doc_id bigint, toxic int")
    model = fit_toxicity(corpus, labels)
    rows = score_toxicity(corpus, model)
    assert Counter(tuple(r["row"]) for r in rows.collect()) == Counter(tuple(r) for r in corpus.collect())
    assert rows.where("toxic").count() == 0
    assert score_toxicity(nothing, fit_toxicity(nothing, labels)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p>The  first<br>paragraph is of&nbsp;some length and it is in the article as it was to be.<p>Short.
<aside>Read more</aside><p>One <b>bold</b> &lt;word&gt;.</p><div id="comments"><p>I was here.</p></div></article>
<form><label>Mail</label></form><!-- <p>hidden</p> --><footer>&copy; site</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text(PAGE) == ("A & B\n\nThe first paragraph is of some length and it is in the article as it was to be."
                               "\n\nShort.\n\nOne bold <word>.")


def test_blocks_without_article_inherit_from_neighbours():
    long = "This is a text that is long enough to be in the main part of the page, and it has the words that are in use. " * 2
    menu = '<p><a href="/a">First link</a> <a href="/b">second link</a></p>'
    assert main_text(f"<body>{menu}<p>Tiny</p>{menu}<p>{long}</p><p>So.</p><p>{long}</p>{menu}") == \
        f"{long.strip()}\n\nSo.\n\n{long.strip()}"


LONG = "This is a text that is long enough to be in the main part of the page, and it has the words that are in use. " * 2
#: Made up for the test: an advert without function words.
ADVERT = "Mega sale today: shoes, jackets, watches, bags, hats! Save 50% now! Order online, free shipping, limited stock, top brands only!"


def test_text_decides_inside_articles_too():
    text = LONG.strip()
    assert main_text(f"<article><h1>Title</h1><p>{LONG}<p>{ADVERT}<p>Buy!<p>{ADVERT}<p>{LONG}<p class='share'>Tell others<p>End.</article>") == \
        f"Title\n\n{text}\n\n{text}\n\nEnd."
    cards = '<article><h3><a href="/x">Another story</a></h3><p>A short teaser.</p></article>' * 3
    assert main_text(f"<body><div><p>{LONG}</p><p>{LONG}</p></div>{cards}</body>") == f"{text}\n\n{text}"
    assert main_text("<article><p>Tiny.</p></article>") == "Tiny."


@pytest.mark.parametrize("around", [
    '<div class="layout no-sidebar">{}</div>', '<div class="has-sidebar">{}</div>', '<div class="social widget">{}</div>',
    '<form id="page">{}</form>', '<svg class="icon"/>{}<svg><text>x</text></svg>', "<video-player></video-player>{}"])
def test_layout_does_not_hide_the_article(around):
    article = f"<article><p>{LONG}</p><p>So.</p></article>"
    comments = f'<div id="comments"><p>{LONG * 5}</p></div>'
    for page in (article, f"<div><p>{LONG}</p><p>So.</p></div>", article + comments):
        assert main_text(f"<body><nav>Home</nav>{around.format(page)}<footer>Site</footer></body>") == f"{LONG.strip()}\n\nSo."


def test_articles_keep_text_without_stop_words():
    names = "Anna Berg | Carl Dahl | Eva Falk | Gustav Holm | " * 8
    short = "Berg, Dahl"
    page = f"<body><nav><a href='/'>Home</a></nav><article><p>{names}<p>{short}<p>{names}<p>{LONG}</article><p>{LONG}</p></body>"
    assert main_text(page).startswith("\n\n".join([names.strip(), short, names.strip(), LONG.strip()]))


def test_broken_quotes_in_tags():
    assert main_text(f"<article><p title=\"15\" screen\">{LONG}<p title='a>b' x='>{LONG}</article>") == \
        f"{LONG.strip()}\n\n{LONG.strip()}"
    for piece in ('<p title="x>', "<p title='", "<p ", "<!", '<a href="/">a</a" ', "< "):
        started = time.process_time()
        main_text(f"<article><p>{LONG}" + piece * (1_000_000 // len(piece)))
        assert time.process_time() - started < 20, piece


def test_odd_pages(spark):
    pages = [(1, "u", None), (1, "u", ""), (None, None, "<p"), (2, "v", "<article>x<p>" + "<div>" * 3_000 + "y"), (3, "w", "a<b&#0;")]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert len(rows) == 5 and all(len(r["text"]) == r["n_chars"] for r in rows)
    assert {r["text"] for r in rows if r["page_id"] == 1} == {""}


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(int(k), "w " * int(rng.integers(0, 90)), s) for k, s in enumerate(rng.choice(["b", "é", "z", None], 4_000, p=[.7, .1, .1, .1]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(docs)
    again = sorted((r["row"]["doc_id"], r["copies"]) for r in mix_sources(docs.repartition(7)).collect())
    found = mixed.collect()
    assert sorted((r["row"]["doc_id"], r["copies"]) for r in found) == again
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        assert 0 <= r["copies"] <= 2
        size[r["row"]["source"]] += r["size"]
        taken[r["row"]["source"]] += r["copies"] * r["size"]
        target[r["row"]["source"]] = r["target"]
    total = 1.5 * sum(size.values())
    assert sum(target.values()) == pytest.approx(total)
    level = {s: target[s] / w for s, w in (("b", 3), ("é", 2), ("z", 1), (None, 3))} if target["b"] < 2 * size["b"] else {}
    open_levels = [v for s, v in level.items() if target[s] < 2 * size[s] - 1e-6]
    assert max(open_levels, default=1) == pytest.approx(min(open_levels, default=1))
    for source, words in taken.items():
        assert abs(words - target[source]) < 0.03 * size[source]


def test_mix_of_odd_rows(corpus, nothing):
    assert Counter(tuple(r["row"]) for r in mix_sources(corpus).collect()) == Counter(tuple(r) for r in corpus.collect())
    assert mix_sources(nothing).count() == 0


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1_500, 24)) + 3 * rng.standard_normal((10, 24))[rng.integers(0, 10, 1_500)]
    vectors[40] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(10_000, None), (10_100, [0.0] * 24), (10_200, [float("nan")] * 24), (10_300, [None] + [1.0] * 23), (None, [1.0] * 24)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_neighbours(df).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["score"], r["vec_id"]))
    assert sorted(found) == list(range(0, 1_500, 100)) and found[0][0] == (0.0, 40)
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert near == sorted(near) and len(near) == 10
        assert all(s == pytest.approx(distance[v]) for s, v in near)
        hits += len({v for _, v in near} & set(np.lexsort((np.arange(1_500), distance))[:10].tolist()))
    assert hits >= 0.95 * 150
    assert nearest_neighbours(df.where("vec_id < 4")).count() == 3
    assert nearest_neighbours(df.where("vec_id < 0")).count() == 0


def counts(text):
    words, where = re.findall("[^\x20\x09-\x0d]+", text or ""), defaultdict(list)
    for k in range(len(words) - 4):
        where[tuple(words[k:k + 5])].append(k)
    repeated = {j for ks in where.values() if len(ks) > 1 for k in ks for j in range(k, k + 5)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_equal_brute_force(corpus):
    docs = corpus.union(corpus.limit(1).withColumn("text", F.lit("a|b\na|b\n\n a#\na|b\nc d e f g c d e f g c")))
    for r in with_counts(docs).collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts(r["text"])


def test_quality_verdicts_follow_the_labels(spark, mid_dir, nothing):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    rows = judge_quality(docs, labels).join(labels, "doc_id").where("not base_failed").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()
    share = {r["quality"]: r["share"] for r in rows}
    assert share[1] > 0.98 and share[0] < 0.2
    assert judge_quality(nothing, labels).count() == 0


def test_near_duplicates_are_linked_by_text_alone(spark, small_dir):
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(40)) for name in ("ka", "lo", "mi", "tu"))
    rows = [(5, one), (9, two), (None, one), (None, two), (None, three), (None, three + " end"), (7, four), (7, three + " x"), (12, four)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), small_dir)
    assert Counter(map(tuple, kept.collect())) == Counter([(5, one), (9, two), (7, three + " x"), (7, four)])


def test_pipeline_stages(spark, small_dir, corpus, nothing):
    for docs in (corpus, nothing):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, small_dir)
            assert out.columns == docs.columns
            docs = spark.createDataFrame(out.collect(), docs.schema)
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.count() > 0
