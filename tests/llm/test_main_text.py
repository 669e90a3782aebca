import itertools
import math

import pytest

from groovestore.llm.main_text import evidence, fit, fit_pages, from_counts, page_texts, parse, with_main_text

# Made-up pages with an article amid the usual surroundings.
PAGE = (
    '<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var t="</p>";</script></head><body>'
    '<nav><ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul></nav><!-- x --><div class="ad">Buy {0}</div>'
    "<article><h1>Title {0}</h1><p>First &amp; best<br>line\n of <b>text</b>.<p>Second <a href='#'>link</a> &eacute;&#233;.</p><ul><li>one<li>two</ul>"
    '<div class="comments"><p>I disagree</p></div></article><aside>More {0}</aside><form>Name <input></form><footer>&copy; us</footer></body></html>'
)
WANT = "Title {0}\n\nFirst & best line of text.\n\nSecond link éé.\n\none\n\ntwo"
MODEL = fit_pages([PAGE.format(i) for i in range(20)])


def test_article_without_its_surroundings():
    assert MODEL.text(PAGE.format("x")) == WANT.format("x")


def test_pages_that_do_not_mark_their_article():
    page = PAGE.replace("<article>", '<div class="article">').replace("</article>", "</div>")
    assert MODEL.text(page.format("x")) == WANT.format("x")


# Made-up page whose surroundings hold paragraphs, and whose article holds lists, quotes and tables.
OTHER = (
    '<html><body class="has-sidebar"><header><p>Site name</p></header><div class="cookie-notice"><p>We use cookies.</p></div>'
    '<nav><p>Menu</p><ul><li><a href="#">Home</a></li></ul></nav><div class="page"><{0}><h1>T</h1><p>One <a href="#">link</a>.</p>'
    '<ul><li>item one</li><li><a href="#">item two</a></li></ul><blockquote><p>Quoted</p></blockquote><table><tr><td>c1</td><td>c2</td></tr></table>'
    '<div class="ad"><p>Buy now</p></div><form><p>Your name</p></form><p>Last</p><section id="comments"><article><p>I disagree</p></article></section></{1}>'
    "<aside><article><p>Teaser</p></article><article><p>Teaser</p></article></aside></div><footer><p>Legal</p><p>More legal</p></footer></body></html>"
)


@pytest.mark.parametrize("element", ["article", "main", 'div class="post-content"', "div"])
def test_pages_of_another_structure(element):
    simple = "<body><nav><ul><li><a>Home</a></li></ul></nav><div class='ad'>Buy</div><article><h1>T</h1><p>Text</p></article><footer>us</footer></body>"
    model = fit_pages([simple] * 50)
    want = ["T", "One link.", "item one", "item two", "Quoted", "c1", "c2", "Last"]
    assert model.text(OTHER.format(element, element.split()[0])) == "\n\n".join(want)


def test_marginals_equal_enumeration():
    model = from_counts({("stay", "", True): 0.5, ("around", "", False): 3.0, ("article", "", False): 2.0})
    nodes = parse('<div><p>a</p><div class="menu"><a>b</a><p>c</p></div></div><main>d</main>')
    total = [[0.0] * 3 for _ in nodes]
    for states in itertools.product(range(3), repeat=len(nodes) - 1):
        states = (0, *states)
        weight = math.prod(model.pairs[evidence(nodes, i)][states[n.parent]][states[i]] for i, n in enumerate(nodes) if i)
        for t, s in zip(total, states, strict=True):
            t[s] += weight
    for got, want in zip(model.beliefs(nodes), total, strict=True):
        assert all(abs(g - w / sum(want)) < 1e-9 for g, w in zip(got, want, strict=True))


def test_every_page_of_a_table(spark, tmp_path):
    rows = [(i, f"http://site/{i}", PAGE.format(i)) for i in range(5)] + [(5, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    out = {r["page_id"]: r for r in page_texts(spark, str(tmp_path)).collect()}
    assert [out[i]["text"] for i in range(6)] == [WANT.format(i) for i in range(5)] + [""]
    assert all(r["n_chars"] == len(r["text"]) for r in out.values())


def test_odd_pages(spark):
    rows = [(1, None, 1), (2, "", 1), (3, "<p>&lt;b&gt;", 1), (4, "<div>" * 3000 + "deep", 1), (5, PAGE.format("y"), 1), (5, PAGE.format("y"), 1), (6, "</p></div><<a", 1)]
    rows += [(7, "<article>" + "<p>long text</p>" * 30_000 + "</article>", 1)]
    pages = spark.createDataFrame(rows, "page_id long, html string, url int")
    out = with_main_text(pages, fit(pages)).collect()
    assert len(out) == len(rows) and all(r["text"] is not None for r in out)
    assert [r["text"] for r in out if r["page_id"] in (1, 2)] == ["", ""]
    assert {r["text"] for r in out if r["page_id"] == 5} == {WANT.format("y")}
    assert next(r["text"] for r in out if r["page_id"] == 7).count("long text") == 30_000
    assert with_main_text(pages.limit(0), fit(pages.limit(0))).count() == 0
