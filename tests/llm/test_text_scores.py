"""Classifiers on held-out rows, licence notices and page texts."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from candlewick.llm import boosting, extraction, language, licenses, quality, toxicity
from candlewick.sources.tables import read_table

ODD_ROWS = [(1, None), (2, ""), (3, "123 --- 45"), (4, "ñ"), (5, "x " * 50_000)]


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return os.path.join(data_root, "sf0.1")


@pytest.mark.parametrize(("job", "label", "least"), [(quality.document_quality, "quality", 0.97), (toxicity.document_toxicity, "toxic", 0.97)])
def test_held_out_accuracy(spark, tables, job, label, least):
    scored = job(spark, tables).where("held_out").join(read_table(spark, tables, "labels"), "doc_id").toPandas()
    assert len(scored) > 500
    assert (scored.predicted == scored[label]).mean() >= least
    assert scored.score.between(0, 1).all()


def test_scores_of_odd_rows_and_without_labels(spark):
    docs = spark.createDataFrame(ODD_ROWS, "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    for score in (quality.score_quality, toxicity.score_toxicity):
        assert score(docs, labels).where("score BETWEEN 0 AND 1").count() == len(ODD_ROWS)
        assert score(docs.limit(0), labels).count() == 0


def test_trees_learn_a_rule_and_isotonic_rises():
    x = np.random.default_rng(1).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    odds = boosting.fit(x[:1500], y[:1500]).log_odds(x[1500:])
    assert ((odds > 0) == y[1500:]).mean() > 0.95
    steps = boosting.isotonic(odds, y[1500:])
    assert (np.diff(steps[0]) > 0).all() and (np.diff(steps[1]) > 0).all()


def test_languages(spark, tables):
    found = language.document_languages(spark, tables).where("held_out").join(read_table(spark, tables, "documents"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.99 * found.count()


def test_language_of_odd_rows(spark):
    learnt = language.learn(spark.createDataFrame([(1, "the cat sat on the mat " * 9, "en"), (2, "el niño está en la casa " * 9, "es"), (3, "x", None)], "doc_id long, text string, lang string"))
    found = {r.doc_id: r.lang_pred for r in language.identify(spark.createDataFrame([*ODD_ROWS, (6, "EL NIÑO ESTÁ")], "doc_id long, text string"), learnt).collect()}
    assert [found[i] for i in (1, 2, 3, 6)] == ["und", "und", "und", "es"]
    assert found[4] != "und"


def test_licences(spark):
    texts = [
        "Released under the MIT License. Under The -- mit\nlicense!",
        "Apache License, Version 2.0; CC BY-NC 4.0",
        "released undr the MIT license",
        "under the mit licenses are",
        "GNU General Public Licence",
        None,
    ]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows[:2]] == [(9, 2, 1, 5, "mit"), (10, 2, 0, 5, "apache-2,cc-by-nc")]
    assert [(r.n_base, r.base_labels, r.labels) for r in rows[2:]] == [(0, "", "mit"), (0, "", "mit"), (0, "", "gpl"), (0, "", "")]
    assert rows[2].spans[0].edits == 1 and rows[2].spans[0].word == 1
    assert rows[5].first_word is None and rows[5].n_words == 0


PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><nav><a href=/>Home page of the site</a></nav>
<header><h1>Site name</h1></header><div class="ad">Buy this, buy that, and buy more of it now</div>
<article><h1>Fish &amp; chips</h1><p><b>First   paragraph, with a comma, and more.<br><p>Second&nbsp;one is <i>open</i>, and long enough.<ul><li>Point</ul>
<form><p>Your name, please, in full</p></form><div class="comments"><p>Nice article, thanks, I liked it very much</p></div></article>
<aside>More</aside><footer>&copy; 2020, all rights</footer>"""


def test_page_text():
    assert extraction.main_text(PAGE) == "Fish & chips\nFirst paragraph, with a comma, and more.\nSecond one is open, and long enough.\nPoint"
    assert extraction.main_text("<div><p>Only text, without an article around it at all.</p></div><footer>x</footer>") == "Only text, without an article around it at all."
    assert [extraction.main_text(x) for x in (None, "", "<p", "<script>x")] == ["", "", "", ""]


def test_page_text_beside_the_best_container():
    body = "A long paragraph, with commas, and with more than enough words to be the text of this page. " * 5
    menu = "<ul><li><a href=/a>First other page</a><li><a href=/b>Second other page</a></ul>"
    page = f"<div><h1>Title</h1>{menu}<div><p>{body}</p><p>{body}</p></div><p>One more remark.</p><div>Short end</div></div>"
    assert extraction.main_text(page).split("\n") == ["Title", body.strip(), body.strip(), "One more remark.", "Short end"]


LONG = "A long paragraph, with commas, and with more than enough words to be the text of this page."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f'<div class="content has-sidebar"><p>{LONG}</p></div>', LONG),
        (f"<body><form action=/x><h1>Title</h1><p>{LONG}</p></form></body>", f"Title\n{LONG}"),
        (f'<article><p class="overflow-hidden">One.</p><p class="market-share">Two.</p><p class="side-by-side">{LONG}</p></article>', f"One.\nTwo.\n{LONG}"),
        (f'<article><h1 title="The hidden valley">Valley</h1><p>{LONG}</p></article>', f"Valley\n{LONG}"),
        (f'<article><h1 title="5" tall">Five inches</h1><p>{LONG}</p></article>', f"Five inches\n{LONG}"),
        (f"<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> be so.</p><p>{LONG}</p></article>", f"Let x=2 be so.\n{LONG}"),
        (f"<article><p>One <svg><title>i</title><path d='M0'/></svg>sentence <script>if (a<b) x()</script>only.</p><p>{LONG}</p></article>", f"One sentence only.\n{LONG}"),
        (f"<body><header><a href=/>Site</a><p>The tagline, of the site</p></header><div><h1>Title</h1><p>{LONG}</p></div></body>", f"Title\n{LONG}"),
        (f'<div id="wrap"><div class="main-menu"><a href=/>Home</a></div><div class="post"><h2>Title</h2><p>{LONG}</p></div><div id="comments"><p>{LONG} {LONG} {LONG}</p></div></div>', f"Title\n{LONG}"),
        (f"<table><tr><td class=nav><a href=/a>First</a><td><font><b>Title</b><p>{LONG}</p></font></table>", f"Title\n{LONG}"),
        (f"<section class='section'><div class=row><div class='col-8'><p>{LONG}</p><p>{LONG}</p></div><div class='col-4 sidebar'><p>More</p></div></div></section>", f"{LONG}\n{LONG}"),
        (f'<article hidden="until-found"><p>{LONG}</p></article><p hidden>No</p><p aria-hidden="true">No</p><p style="color:red; display: none">No</p>', LONG),
    ],
)
def test_pages_of_common_layouts(page, text):
    assert extraction.main_text(page) == text


def test_pages_of_a_table(spark):
    rows = [(1, "u", PAGE, 0), (1, "u", PAGE, 0), (2, None, None, 1), (3, "v", "", 1), (4, "w", f"<p>{LONG}" * 20_000, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = sorted((r.page_id, r.n_chars, len(r.text)) for r in extraction.extract_pages(pages).collect())
    size = len(extraction.main_text(PAGE))
    assert found == [(1, size, size)] * 2 + [(2, 0, 0), (3, 0, 0), (4, 20_000 * (len(LONG) + 1) - 1, 20_000 * (len(LONG) + 1) - 1)]
    assert extraction.extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MPL license", ""),
        ("under the BIT license", ""),
        ("Apache License, Version 1.1", ""),
        ("Apache Licence, Version 2", "apache-2"),
        ("under te MIT licence", "mit"),
        ("CC BY SA", ""),
        ("GNU Lesser General Public Licence", "lgpl"),
        ("Creative Commons Attribution-NonComercial", "cc-by"),
        ("Creative Comons Attribution-NonCommercial 4.0", "cc-by-nc"),
    ],
)
def test_similar_licences_are_told_apart(text, labels):
    notices = [licenses.Notice(*item) for item in licenses.NOTICES.items()]
    assert licenses.scan_text(text, notices)[5] == labels


def test_licences_equal_plain_search_on_odd_rows(spark, words):
    texts = [*(t for _, t in ODD_ROWS), "under the mit license " * 3, words(20_000) + " CC-BY-NC " + words(9), words(50).replace(" ", " cc by nc ", 3)]
    rows = [(i % 7, text, "x") for i, text in enumerate([*texts, texts[5]])]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string").repartition(3)).collect()

    def plain(text):
        w = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        at = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(w)) if w[i : i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in at]
        return len(w), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in at}))

    assert sorted(map(str, ((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found))) == sorted(
        str((i, *plain(text))) for i, text, _ in rows
    )
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_many_languages_and_a_rare_one(spark, words):
    # Seventy made-up languages, each with syllables of its own; the last has three texts among thousands.
    draw = np.random.default_rng(4)
    letters = [chr(c) for c in range(ord("a"), ord("z") + 1)]
    sounds = [["".join(draw.choice(letters, 3)) for _ in range(12)] for _ in range(70)]
    rows = [(i, words(60, i, sounds[i % 69]), f"l{i % 69:02d}") for i in range(2070)] + [(9000 + i, words(60, i, sounds[69]), "rare") for i in range(3)]
    docs = spark.createDataFrame([(*r, 1, 0.0) for r in rows], "doc_id long, text string, lang string, rows int, score double")
    model = language.learn(docs, train_rows=20)
    assert len(model.languages) == 70
    fresh = [(i, words(40, 500 + i, sounds[i % 70])) for i in range(140)]
    fresh += [(200, words(40, 7, sounds[3])), (200, words(40, 7, sounds[3]))]
    found = language.identify(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()
    want = {i: "rare" if i % 70 == 69 else f"l{i % 70:02d}" for i in range(140)} | {200: "l03"}
    assert len(found) == 142 and all(r.lang_pred == want[r.doc_id] and r.score > 0.5 for r in found)
    assert language.identify(docs.limit(0), model).count() == 0
    nothing = language.learn(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs.limit(3), nothing).collect()} == {"und"}


def test_equal_shares_go_to_the_first_name(spark):
    docs = spark.createDataFrame([(1, "one and the same text", "b"), (2, "one and the same text", "a")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.identify(docs, language.learn(docs)).collect()} == {"a"}
