import html
import math
import re
import time
from collections import Counter, defaultdict

import pytest

from hourglass.llm import page_text
from hourglass.llm.page_text import branches, extract_text, page_texts, read_page, unimportant_nodes


def text_of(spark, *pages, host="https://site.example/"):
    rows = [(k, f"{host}{k}", page, "x") for k, page in enumerate(pages)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    return [r.text for r in got.orderBy("page_id").collect()]


def test_made_up_pages(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p><p>no";</script></head><body><header>Site</header>
      <nav><ul><li>Menu</ul></nav><div class="ad big">Buy</div><article class=post><h1>Title &amp; more</h1><p>One <b>two<br>
      three<p>Four&nbsp;&eacute; &lt;5&gt;<!-- <p>no --><div id="comments"><p>First!</p></div><form>Name</form><ul><li>a<li>b</ul>
      <aside>Side</aside><p>Last <span class="ads">no</span> one</article><footer>&copy; x</footer>"""
    assert text_of(spark, page, None, "", "plain &amp; simple", "<p>a<p>b <i>c</i>d") == [
        "Title & more\nOne two three\nFour\xa0é <5>\na\nb\nLast\none", "", "", "plain & simple", "a\nb cd"]


@pytest.mark.parametrize("sent", [page_text.SENT_NODES, 0])
def test_same_text_on_all_pages_of_a_site_goes(spark, monkeypatch, sent):
    monkeypatch.setattr(page_text, "SENT_NODES", sent)
    pages = [f"<div class=x1>Read our app in the store</div><div class=x2>Story number {k}</div>" for k in range(30)]
    assert text_of(spark, *pages) == [f"Story number {k}" for k in range(30)]
    assert text_of(spark, *pages[:5]) == [f"Story number {k}" for k in range(5)]
    assert text_of(spark, pages[0]) == text_of(spark, *[pages[0]] * 30)[:1] == ["Read our app in the store\nStory number 0"]


@pytest.mark.parametrize("number", [5, 30])
def test_whole_branches_go(spark, number):
    menu = "<div>Topics<ul>{}</ul></div>"
    pages = [menu.format("".join(f"<li><a href=/{k}>Link {k} {j}</a>" for j in range(k % 3 + 1))) + f"<div><h2>Story</h2><p>Number {k}<p>End</div>"
             for k in range(number)]
    assert text_of(spark, *(p.replace("<div>Topics", "<div class=x>Topics") for p in pages)) == [f"Number {k}\nEnd" for k in range(number)]
    # Within a marked article, headings and lists of links that differ stay.
    marked = [f"<article><h1>News</h1><p>Number {k}<ul><li><a href=/>Source {k}</a></ul></article>" for k in range(number)]
    assert text_of(spark, *marked) == [f"News\nNumber {k}\nSource {k}" for k in range(number)]
    shared = [f"<article><h1>Title {k}</h1><p>The same report<p>on every page</article>" for k in range(number)]
    assert text_of(spark, *shared) == [f"Title {k}\nThe same report\non every page" for k in range(number)]


def test_importance_is_the_entropy_over_the_pages(spark):
    pages = [f"<div class=a>{'x' if k else 'y'}</div><div class=b>{k % 4}{'<p>z' * (k % 2)}</div><div class=c><p>same</div><p>{k}" for k in range(40)]
    shown = defaultdict(lambda: ([], []))
    for page in pages:
        for node, values in branches(read_page(page, "")).items():
            for values_so_far, value in zip(shown[node], values):
                values_so_far.append(value)
    entropy = lambda values: -sum(n / len(values) * math.log(n / len(values), len(values)) for n in Counter(values).values())
    weight = {node: 0.9 ** len({*layouts} - {0}) for node, (_, layouts) in shown.items()}
    want = {node for node, (contents, layouts) in shown.items()
            if weight[node] * entropy(contents) + (1 - weight[node]) * entropy([x for x in layouts if x] or [0, 0]) < 0.1}
    rows = spark.createDataFrame([("", page) for page in pages], "_host string, html string")
    assert {r.node for r in unimportant_nodes(rows).collect()} == want and 0 < len(want) < len(shown)


def test_copies_spread_over_many_tasks_keep_their_text(spark):
    page = "<div class=x1>Read our app in the store</div><div class=x2>The only story</div>"
    rows = spark.range(0, 60, 1, 30).selectExpr("id as page_id", "'https://site.example/' as url", f"'{page}' as html")
    assert {r.text for r in extract_text(rows).collect()} == {"Read our app in the store\nThe only story"}


def test_tables(spark, sf001, odd):
    for root in (sf001, odd):
        pages = {r.page_id: r.html for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
        rows = page_texts(spark, root).collect()
        assert len(rows) == len(pages)
        for row in rows:
            article = re.search(r"<article>(.*?)</article>", pages[row.page_id] or "", re.S)
            blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
            want = "\n".join(x for x in (" ".join(re.split(r"[ \t-\r]+", html.unescape(re.sub(r"<[^>]*>", " ", b)))).strip() for b in blocks) if x)
            assert row.text == want and row.n_chars == len(want)
    assert extract_text(spark.read.parquet(f"{odd}/pages.parquet").limit(0)).count() == 0


def test_broken_markup_takes_linear_time_and_keeps_its_text():
    for broken in ("a <b " * 200_000, "a <b " * 200_000 + "</p>", "<!x " * 200_000, "<p>text</p>" + "<a href=" * 100_000,
                   "<div>a" * 20_000, "<div>" * 20_000 + "</p>" * 20_000, "<p><h1>" * 10_000 + "<td>" * 10_000):
        start = time.process_time()
        branches(read_page(broken))
        assert time.process_time() - start < 1, broken[:20]
    open_ends = {"<p>one<p>two <b": ["one", "two <b"], "<p>one<!-- a > b": ["one"], "<p>one</p> two <!-- b": ["one", "two"], "<p>one<!-- > --> two": ["one two"],
                 "<p>one<script>if (a > b) c": ["one"], "<p>one<SCRIPT>a > b</script >two": ["onetwo"], "1 < 2": ["1 < 2"], "": []}
    assert {page: [x.text for x in read_page(page).blocks] for page in open_ends} == open_ends
