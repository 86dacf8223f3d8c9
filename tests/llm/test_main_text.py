"""Tests for main text extraction on handwritten pages, held-out layouts and sample pages.

All pages and their texts are synthetic.
"""

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shareledger.llm import jobs
from shareledger.llm.dom import Forest, NodeKind
from shareledger.llm.hints import Hint
from shareledger.llm.main_text import Extractor, decode, extract_main_text
from shareledger.llm.node_features import node_features
from shareledger.llm.page_layouts import generate_labelled_pages
from tests.llm.samples import physical_plan, prose
from tests.support import make_df, collect_sorted

A, B, C, NOISE, LONG_NOISE = (prose(Random(n), n) for n in (60, 45, 30, 18, 110))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
PAGES = {
    "semantic tags": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article><h1>Title</h1><p>{A}</p><aside>{NOISE}</aside><p>{B}</p><p>{C}</p></article>
        <section id="comments"><article><p>{LONG_NOISE}</p></article></section></main>
        <aside><p>{NOISE}</p></aside><footer><p>{NOISE}</p></footer>""",
    "named boxes": f"""<div id="cookieBanner"><p>{NOISE}</p><button>OK</button></div>
        <div class="page has-sidebar"><div class="top-menu"><ul>{LINKS}</ul></div>
        <div class="entry"><h1>Title</h1><p>{A}</p><div class="ad-slot">{NOISE}</div><p>{B}</p>
        <form><p>{NOISE}</p><input></form><p>{C}</p></div><div class="sidebar"><p>{NOISE}</p></div>
        <div class="comment-list"><p>{LONG_NOISE}</p><p>{LONG_NOISE}</p></div></div>""",
    "nameless boxes": f"""<div class="q1"><ul>{LINKS}</ul></div>
        <div class="q2">{NOISE} <a href=/>OK</a></div>
        <div class="q3"><div class="q4"><h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p></div>
        <div class="q5"><h3>2 replies</h3><div><b>ann</b><p>{LONG_NOISE}</p></div>
        <div><b>bo</b><p>{NOISE}</p></div></div></div><div class="q6">{NOISE}</div>""",
    "a table": f"""<table><tr><td colspan=2><a href="/">Site</a><tr><td><ul>{LINKS}</ul>
        <td><h2>Title</h2><font>{A}<br><br>{B}<br>{C}</font>
        <tr><td colspan=2>© Site 1999</table>""",
    "no container": f"<nav>{LINKS}</nav><h1>Title</h1><p>{A}<p>{B}<p>{C}<footer>{NOISE}",
    "split in two": f"""<div class="nav">{LINKS}</div>
        <div><h1>Title</h1><div class="text"><p>{A}</p></div>
        <div class="promo"><p>{NOISE}</p></div><div class="text"><p>{B}</p><p>{C}</p></div></div>
        <div style="display: none"><p>{LONG_NOISE}</p></div>""",
}


@pytest.fixture(scope="module")
def extractor():
    return Extractor.for_common_layouts()


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text_from_handwritten_pages(extractor, layout):
    assert extractor.texts_of([PAGES[layout]]) == [f"Title {A} {B} {C}"]


# HTML fragments to insert among an article's paragraphs, mapped to their expected extracted text.
INSETS = {
    **{
        f"<section {name}><h2>Part</h2><p>{C}</p></section>": f"Part {C}"
        for name in (
            "id=side-effects",
            "id=related-work",
            "id=legal-background",
            "id=discussion",
        )
        + ("id=cookie-recipes", "class=social-history")
    },
    f'<h2 id="social-policy">Part</h2><p>{C}</p>': f"Part {C}",
    f'<h2 id="navigation">Part</h2><p>{C}</p>': f"Part {C}",
    '<p><a href="/report">Read the full report</a></p>': "Read the full report",
    f'<p><a href="/report">{NOISE}</a></p>': NOISE,
    '<pre>x = 1 <span class="comment"># one</span></pre>': "x = 1 # one",
    f'<p>A <em class="legal-term">lien</em>. {C}</p>': f"A lien. {C}",
    f'<div id="related"><h3>Related</h3><ul>{LINKS}</ul></div>': "",
    "<div><video src=a.mp4></div>": "",
    f"<div><audio src=a.ogg></div><p>{C}</p><audio><p>No player</p></audio>": C,
    f"<object data=a.pdf><p>{C}</p>": C,
    "<div><iframe src=/a></div>": "",
    "<script src=//cdn.example/lib/>code()</script>": "",
    f'<script src="a.js"/><p>{C}</p><script>code()</script>': C,
    "<svg><svg><path/></svg><svg/><text>drawn</text></svg>": "",
    "<template><template></template><p>later</p></template>": "",
    f'<ins class="adsbygoogle">{NOISE}</ins>': "",
    '<span class="advert">Buy <span>now</span> and save</span>': "",
    f'<p>{NOISE} <span class="advert">Buy now</span> {C}</p>': f"{NOISE} {C}",
    f'<p>Un<a class="ad" href="/">Buy now</a>broken. {C}</p>': f"Unbroken. {C}",
    f'<p>{NOISE} <span class="advert">Buy now<p>{C}</p>': f"{NOISE} {C}",
}


@pytest.mark.parametrize("inset", INSETS, ids=lambda inset: inset[:40])
def test_handles_fragments_inserted_among_paragraphs(extractor, inset):
    templates = [
        "{}",
        f"<nav><ul>{LINKS}</ul></nav><main>{{}}</main><footer>{NOISE}</footer>",
    ]
    for template, position in product(templates, (1, 2, 3)):
        parts = [("<h1>Title</h1>", "Title"), (f"<p>{A}</p>", A), (f"<p>{B}</p>", B)]
        markup, texts = zip(
            *parts[:position], (inset, INSETS[inset]), *parts[position:]
        )
        page = template.format(f"<article>{''.join(markup)}</article>")
        assert extractor.texts_of([page]) == [" ".join(filter(None, texts))]


@pytest.mark.parametrize(
    "box", ['div class="comments"', "aside", 'section id="comments"']
)
@pytest.mark.parametrize("paragraphs", [30, 500])
def test_removes_boilerplate_much_longer_than_article(extractor, box, paragraphs):
    article = f"<article><h1>Title</h1><p>{NOISE}</p><p>{C}</p>{{}}</article>"
    boilerplate = f"<{box}>{f'<p>{LONG_NOISE}</p><p>{B}</p>' * (paragraphs // 2)}</{box.split()[0]}>"
    article_only = article.format("")
    pages = [
        article_only + boilerplate,
        boilerplate + article_only,
        article.format(boilerplate),
    ]
    assert extractor.texts_of(pages) == [f"Title {NOISE} {C}"] * 3


def test_handles_markup_html_entities_and_whitespace(extractor):
    page = f"""<!DOCTYPE html><title>No</title><style>p > a {{}}</style><ARTICLE><h1>T</h1>
        <p title="a > b">  un<b>bro</b>ken,\n\t<a href=x>linked</a> 1 < 2 &lt;p&gt; &amp;amp; {A}
        <!-- <p>no</p> --><script>"</p>"</script><span hidden>no</span>&#233;&#x1F600;&nbsp;z<br>y
        &#{"9" * 5000};</p><ul><li>one<li>two</ul><table><tr><td>1<td>2</table>
        <p>{B}</div></ARTICLE>"""
    assert extractor.texts_of([page]) == [
        f"T unbroken, linked 1 < 2 <p> &amp; {A} é😀\xa0z y \ufffd one two 1 2 {B}"
    ]


def test_precision_and_recall_on_held_out_layouts(extractor):
    forest = Forest.parse(generate_labelled_pages(400, seed=1))
    predicted = decode(forest, extractor.trees.log_odds(node_features(forest)))
    is_main = forest.above(forest.hints & int(Hint.LABELLED_MAIN) > 0) > 0
    is_main &= forest.above(forest.hints & int(Hint.LABELLED_OTHER) > 0) == 0
    true_positives = forest.chars[predicted & is_main].sum()
    assert (
        true_positives > 0.96 * forest.chars[predicted].sum()
        and true_positives > 0.96 * forest.chars[is_main].sum()
    )


def test_decode_finds_optimal_consistent_labelling():
    forest = Forest.parse(["<div><p>a</p><div><p>b</p>c</div></div><p>d</p>", "e"])
    labellings = np.array(list(product([False, True], repeat=len(forest))))
    consistent = labellings[(labellings <= labellings[:, forest.parent]).all(axis=1)]
    for seed in range(30):
        log_odds = np.random.default_rng(seed).normal(size=len(forest))
        node_scores = log_odds * forest.below(forest.kind == NodeKind.TEXT)
        assert (
            decode(forest, log_odds).tolist()
            == consistent[(consistent @ node_scores).argmax()].tolist()
        )


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        "<": "<",
        f"<nav>{LINKS}</nav><footer>{NOISE}</footer><script>": "",
        A: A,
        "<div><video><iframe></div>" * 20_000 + f"<p>{A}</p>": A,
        "<div>" * 20_000 + f"<p>{A}</p>": A,
        f"<article>{f'<p>{A}</p>' * 5000}</article>": " ".join([A] * 5000),
    }
    pages_df = make_df(
        spark, "page_id long, html string", [(None, page) for page in expected] * 2
    )
    result_df = extract_main_text(pages_df.withColumn("text", F.lit(0)))
    assert result_df.columns == [
        "page_id",
        "html",
        "text",
    ] and result_df.count() == 2 * len(expected)
    assert dict(collect_sorted(result_df, "html", "text")) == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_fits_on_custom_labelled_pages(spark):
    template = '<div><p>{}</p></div><footer data-main="1">{}</footer>'
    labelled_df = make_df(
        spark, "html string", [(template.format(A * n, B),) for n in range(1, 40)]
    )
    assert Extractor.fit(labelled_df, training_rows=30).texts_of(
        [template.format(A, C)]
    ) == [C]


def test_job_extracts_sample_pages_without_shuffle(spark, data_dir):
    input_dir, expected = str(data_dir / "sf0.1"), []
    for page_id, url, page in collect_sorted(
        jobs.read_table(spark, input_dir, "pages")
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    result_df = jobs.page_texts(spark, input_dir)
    assert "Exchange" not in physical_plan(result_df)
    assert collect_sorted(result_df) == expected
