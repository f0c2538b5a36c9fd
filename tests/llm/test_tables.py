"""Operators on pages, vectors and groups of documents, against brute force."""

import datetime as dt
import random
import time
from collections import Counter

import numpy as np
import pytest

from pathlens.functions.components import connected_components
from pathlens.llm import embedding_graph, html_extraction, minhash, url_filters


def components(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(300)] + [(900, 901), (5, 5), (700, 700), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert found == {i: 0 for i in range(301)} | {900: 900, 901: 900, 700: 700}


def test_index_finds_every_pair_within_the_distance(spark):
    rnd, size = random.Random(3), minhash.CHUNKS * minhash.SYMBOLS
    given = [rnd.randrange(1 << minhash.BITS) for _ in range(size)]
    rows, distances = [], {}
    pack = lambda symbols: [sum(x << at for x, at in zip(symbols[c : c + minhash.SYMBOLS], minhash.LANES)) for c in range(0, size, minhash.SYMBOLS)]
    for i in range(600):  # the errors lie as evenly over the chunks as they can, the worst case
        wrong = [c * minhash.SYMBOLS + s for s in rnd.sample(range(minhash.SYMBOLS), minhash.SYMBOLS) for c in rnd.sample(range(minhash.CHUNKS), minhash.CHUNKS)][: i % (size + 1)]
        rows.append((i, pack([x ^ (rnd.randrange(1, 1 << minhash.BITS) if k in wrong else 0) for k, x in enumerate(given)]), pack(given)))
        distances[i] = len(wrong)
    table = spark.createDataFrame(rows, "id long, signature array<long>, other array<long>")
    keys = table.select("id", minhash._index_keys().alias("key"))
    other = table.where("id = 0").select(minhash._index_keys().alias("key"))
    found = {r.id for r in keys.join(other, "key", "left_semi").select("id").distinct().collect()}
    assert found >= {i for i, d in distances.items() if d <= minhash.MAX_DISTANCE}
    assert {r.id: r.d for r in table.select("id", minhash._distance("signature", "other").alias("d")).collect()} == distances


def test_near_duplicates_equal_brute_force(spark):
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", "Short text", "short TEXT", "one", *[" ".join(rnd.choices(words, k=80)) for _ in range(20)]]
    for text in texts[5:15]:
        for _ in range(25):
            copy = text.split()
            for at in rnd.sample(range(80), rnd.randrange(4)):
                copy[at] = rnd.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        own = (t or "").lower().split()
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 75 * len(a | b) and b]
    want = components(range(len(texts)), links)
    given = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bucket string").repartition(3)
    for r in minhash.near_duplicates(given).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)
    assert minhash.near_duplicates(given.limit(0)).count() == 0


def test_vectors_equal_brute_force(spark):
    rnd = np.random.default_rng(4)
    x = rnd.normal(size=(400, 16))
    x[100:200] = x[0] + rnd.normal(size=(100, 16)) * 0.05
    x[200] = x[1]
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(x)] + [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, x[1].tolist(), None)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2) & ~np.eye(400, dtype=bool)
    want = components(range(404), list(zip(*np.nonzero(near))))
    found = embedding_graph.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(found) == 404
    for r in found:
        assert (r.n_links, r.component_id) == (near[r.vec_id].sum() if r.vec_id < 400 else 0, want[r.vec_id])


PAGE = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=x>Home</a></nav><form>Mail</form>
<article><h1>Caf&eacute;  news</h1><p>First<b> part</b><p>Second &amp; last<div class="comments"><p>Reader {n}</div></article>
<aside>More</aside><script>var a = "</p>";</script><footer>End</footer></body></html>"""
SOUP = '<html><body><div id="top">Welcome to our site</div><div><p>Story {n} begins</p><p>and ends {n}.</p></div></body></html>'


def test_main_text(spark):
    rows = [(i, "https://a.example/x", PAGE.format(n=i)) for i in range(10)] + [(10 + i, "https://b.example/x", SOUP.format(n=i)) for i in range(10)] + [(20, None, None), (21, "u", "")]
    found = {r.page_id: r for r in html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i].text == "Café news\nFirst part\nSecond & last" for i in range(10))
    assert all(found[10 + i].text == f"Story {i} begins\nand ends {i}." for i in range(10))  # the greeting is template text
    assert found[20].text == found[21].text == "" and found[3].n_chars == len(found[3].text)


def extracted(spark, pages, host="https://a.example/x"):
    """Text of made-up pages by their number."""
    rows = [(i, host, page, "clash", "clash") for i, page in enumerate(pages)]
    given = spark.createDataFrame(rows, "page_id long, url string, html string, host string, token string")
    return {r.page_id: r.text for r in html_extraction.extract_main_text(given).collect()}


def test_article_text_is_kept_whatever_its_markup_is_called(spark):
    inside = {
        "<svg-icon></svg-icon><p>One</p><title-bar></title-bar><p>two</p>": "One\ntwo",
        '<p style="overflow:hidden">One</p><p data-hidden="false">two</p><p hidden>gone</p>': "One\ntwo",
        '<h2 id="related-work">One</h2><section id="search-methods"><p>two</p></section><div class="related-posts">gone</div>': "One\ntwo",
        '<p>One</p><div class="share-buttons">gone</div><ul class="comment-list"><li>gone</li></ul>': "One",
    }
    around = ['<article>{}</article>', '<div class="layout has-sidebar"><article>{}</article><div class="sidebar">no</div></div>', '<form id="search"><main>{}</main></form><nav>no</nav>', '<div class="widget"><article>{}</article></div><footer>no</footer>']
    cases = [(f"<html><body>{outer.format(text)}</body></html>", want) for outer in around for text, want in inside.items()]
    cases += [('<html><body><div class="layout has-sidebar"><p>One</p><div id="sidebar">no</div></div></body></html>', "One"), (None, ""), ("", ""), ("<nav>no</nav>", "")]
    for start in range(0, len(cases), 7):  # too few pages for a template
        for i, text in extracted(spark, [page for page, _ in cases[start : start + 7]]).items():
            assert text == cases[start + i][1], cases[start + i][0]


def test_headings_that_recur_stay_with_their_section(spark):
    page = "<article><h1>Dish {n}</h1><h2>Ingredients</h2><p>{n} eggs and more</p><h2>Our offers</h2><p>Buy a pan today</p></article>"
    rows = [page.format(n=n) for n in range(20)]
    want = {i: f"Dish {i}\nIngredients\n{i} eggs and more" for i in range(20)}
    assert extracted(spark, rows) == want
    assert extracted(spark, rows + rows) == want | {i + 20: t for i, t in want.items()}


def test_deep_nesting_takes_no_longer_and_loses_nothing(spark):
    deep = "<div>" * 30_000 + "in" + "</div>" * 30_000
    start = time.monotonic()
    found, _ = html_extraction.blocks(f"<article><p>One</p>{deep}<p>two</p></article><p>after</p>")
    assert time.monotonic() - start < 5
    assert [(b.text, b.level) for b in found] == [("One", 2), ("in", 2), ("two", 2), ("after", 0)]


def test_captures_of_one_page_keep_their_text(spark):
    copy = '<html><body><div id="top">Welcome to our site</div><div class="copied"><p>A story told once</p><p>and captured often.</p></div></body></html>'
    rows = [(i, "https://a.example/x", copy) for i in range(12)]  # a host with nothing else
    rows += [(20 + i, "https://b.example/x", copy if i < 12 else SOUP.format(n=i)) for i in range(24)]
    found = {r.page_id: r.text for r in html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all("A story told once\nand captured often." in found[i] for i in range(12))
    assert all(found[20 + i] == "A story told once\nand captured often." for i in range(12))
    assert all(found[20 + i] == f"Story {i} begins\nand ends {i}." for i in range(12, 24))


def test_template_texts_inside_articles_are_left_out(spark):
    page = '<html><body><article><h1>Title {n}</h1><div class="zone-a">Try our new phone plan today</div><p>Story number {n} begins here and goes on.</p>{more}</article></body></html>'
    more = '<div class="zone-b">Prices may vary</div>'
    rows = [(i, "https://a.example/x", page.format(n=i, more=more if i % 2 else "")) for i in range(20)]
    rows += [(20, "https://b.example/x", page.format(n=20, more=""))]  # too few pages for a template
    found = {r.page_id: r.text for r in html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Title {i}\nStory number {i} begins here and goes on." for i in range(20))
    assert found[20] == "Title 20\nTry our new phone plan today\nStory number 20 begins here and goes on."


@pytest.mark.parametrize("day, blocked", [(1, False), (2, True), (4, False), (6, True)])
def test_list_entries_hold_for_their_time(spark, day, blocked):
    at = lambda d: dt.datetime(2024, 1, d)
    entries = [("bad", "b.example", at(2), True), ("bad", "B.example.", at(4), False), ("bad", "b.example", at(5), True), ("bad", None, at(1), True)]
    captures = [(1, "http://u@x.B.example:80/p", at(day)), (2, "http://notb.example/", at(day)), (3, None, None)]
    found = url_filters.filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "category string, domain string, changed_at timestamp, listed boolean"),
    )
    assert {r.page_id: r.blocked for r in found.collect()} == {1: blocked, 2: False, 3: False}
    assert not any(n in found._jdf.queryExecution().toString() for n in ("Python", "Arrow", "Pandas"))


def test_captures_of_hot_hosts_equal_brute_force(spark):
    rnd = random.Random(7)
    day = lambda: dt.datetime(2024, 1, rnd.randrange(1, 29))
    domains = ["a.example", "x.a.example", "b.example", "c.example", "example"]
    changes = {(rnd.choice("pq"), rnd.choice(domains[:4]), day()): rnd.random() < 0.6 for _ in range(40)}
    hosts = ["x.a.example", "y.x.a.example", "b.example", "c.example", "none.org", None]
    captures = [(i // 2, f"http://{h}/" if h else "no url", day() if i % 9 else None) for i in range(3000) for h in [rnd.choice(hosts[:1] * 6 + hosts)]]

    def entry(url, at):
        host = url[7:-1]
        own = []
        for category, domain in {c[:2] for c in changes} if at else ():
            past = [(t, on) for (c, d, t), on in changes.items() if (c, d) == (category, domain) and t <= at]
            if past and max(past)[1] and (host == domain or host.endswith("." + domain)):
                own.append((-len(domain), category, domain))
        return min(own)[1:] if own else (None, None)

    found = url_filters.filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp").selectExpr("*", "1 AS host", "2 AS share"),
        spark.createDataFrame([(*c, on) for c, on in changes.items()], "category string, domain string, changed_at timestamp, listed boolean"),
    ).collect()
    want = Counter((*c, *entry(c[1], c[2])) for c in captures)
    assert Counter((r.page_id, r.url, r.fetched_at, r.category, r.domain) for r in found) == want
    assert all(r.blocked == (r.domain is not None) for r in found)
    empty = spark.createDataFrame([], "page_id long, url string, fetched_at timestamp")
    assert url_filters.filter_captures(empty, spark.createDataFrame([], "category string, domain string, changed_at timestamp, listed boolean")).count() == 0


def test_too_low_a_recall_is_an_error(spark, monkeypatch):
    given = spark.createDataFrame([(i, "a", [1.0, i / 100]) for i in range(30)], "vec_id long, label string, embedding array<double>")
    monkeypatch.setattr(embedding_graph, "recall", lambda *_: 0.5)
    with pytest.raises(ValueError, match="0.5000 of the links"):
        embedding_graph.near_duplicate_vectors(given)
