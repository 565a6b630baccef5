"""URL filter, main text extraction and benchmark decontamination on made-up pages and passages."""

import itertools

import numpy as np

import pytest

from roadpulse.llm import latent_decontamination, main_text, url_filter
from tests.llm.conftest import prose

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><p>The site of all sites, for you.</p></header>
<nav><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></nav><div id="cookie-notice"><p>We use cookies on this site. Please agree.</p></div>
<article><h1>A  title</h1><p>First paragraph &amp; more,\n with a <a href=x>link</a>.<p>Short.</p><div class="advert">Buy the best things here, right now.</div>
<p>Second paragraph, which goes on a little longer.</p><section class="comments"><p>Great article, I liked it a lot.</p></section></article>
<aside><p>Other stories that you may like as well.</p></aside><form>Name <input></form><script>var a = "<p>";</script><footer>&copy; All rights</footer>"""


def test_main_text_leaves_out_everything_around_the_article(spark):
    want = "A title\n\nFirst paragraph & more, with a link.\n\nShort.\n\nSecond paragraph, which goes on a little longer."
    assert main_text.main_text(PAGE) == want
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", None), (4, "<p>" * 3000, "x"), (None, "no markup at all, just a sentence.", "x")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {1: want, 2: "", 3: "", 4: "", None: rows[4][1]}


def test_names_and_forms_around_the_page_do_not_hide_the_article():
    want = main_text.main_text(PAGE)
    head, rest = PAGE.split("<body>")
    for start in ('<body class="right-sidebar">', '<body style="display:none">', '<body><form id="f">', '<body><div class="with-sidebar"><form>'):
        assert main_text.main_text(head + start + rest.replace("<form>Name <input></form>", "")) == want, start
    assert main_text.main_text(PAGE.replace("<html>", '<html class="no-widget">')) == want
    own_header = PAGE.replace("<h1>A  title</h1>", '<header class="entry-header"><h1>A  title</h1></header>')
    assert main_text.main_text(own_header) == want
    plain = "<body><form><div><p>A page without an article element, in one form.</p><p>It has a second sentence as well.</p></div></form>"
    assert main_text.main_text(plain) == "A page without an article element, in one form.\n\nIt has a second sentence as well."
    # Long comments stay out, also when each is an article of its own.
    comments = '<section id="comments">' + "<article><p>I have a lot to say about this, and here it is.</p></article>" * 20 + "</section>"
    assert main_text.main_text(PAGE.replace("</article>", "</article>" + comments)) == want


ARTICLE = "<p>The first paragraph of the article is long enough to count as text.</p><{0}>A part with an unlucky name belongs to it, too.</{1}>"


@pytest.mark.parametrize(
    "start",
    ['article class="post hentry category-social"', 'article class="comments-open"', 'article class="tag-search"', 'article class="has-sidebar"', 'main class="no-sidebar"'],
)
@pytest.mark.parametrize("part", ['h2 id="search-methods"', 'div class="related-work"', "p"])
def test_names_that_only_contain_such_a_word_do_not_hide_text(start, part):
    body = ARTICLE.format(part, part.split()[0])
    page = f'<body><div class="site-footer">Imprint and contact of this site.</div><{start}>{body}</{start.split()[0]}></body>'
    assert main_text.main_text(page).split("\n\n") == [
        "The first paragraph of the article is long enough to count as text.",
        "A part with an unlucky name belongs to it, too.",
    ]


@pytest.mark.parametrize(
    "start", ['article class="comment"', 'article id="comment-12"', 'div class="comment-list"', 'section id="comments"', 'div class="related-posts"', 'div class="share-buttons"']
)
def test_comments_and_links_stay_out_also_inside_the_article(start):
    extra = f"<{start}><p>Somebody else wrote this here, and it is no part of the article.</p></{start.split()[0]}>"
    page = f"<body><article>{ARTICLE.format('p', 'p')}{extra}</article>{extra}</body>"
    assert "Somebody" not in main_text.main_text(page) and "unlucky" in main_text.main_text(page)


def test_pages_of_an_empty_table(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


def test_minimum_cut_costs_no_more_than_any_labelling():
    rng = np.random.default_rng(0)
    for _ in range(40):
        scores = rng.normal(0, 2, 7).tolist()
        ties = [(i, i + 1, float(rng.random())) for i in range(6)] + [(0, 4, 0.7), (2, 6, 0.4)]

        def cost(labels, scores=scores, ties=ties):
            alone = sum(max(s, 0) if not x else max(-s, 0) for s, x in zip(scores, labels, strict=True))
            return alone + sum(c for a, b, c in ties if labels[a] != labels[b])

        best = min(cost(labels) for labels in itertools.product([False, True], repeat=7))
        assert abs(cost(main_text.minimum_cut(scores, ties)) - best) < 1e-6


def test_urls_get_rules_first_and_then_the_list(spark):
    urls = [
        "http://a.net/x", "https://M.example.net/en/1", "http://www.example.com/de/5", "http://x.org/fr/1?q", "http://bad.example.com/p/1.html#a",
        "HTTPS://www.bad.example.com/p/1/?utm_source=f", "http://bad.example.com/p/2", "no url", None, "http://notnet/x", "http://h?x://y/z",
    ]
    pages = spark.createDataFrame([(i, u, "v", 1) for i, u in enumerate(urls)], "page_id long, url string, verdict string, w0 int")
    listed = spark.createDataFrame([("http://bad.example.com/p/1",), ("http://bad.example.com/p/1",), (None,)], "url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages, listed).collect()}
    assert got == {
        0: ("a.net", "/x", "net/", "block"),
        1: ("m.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("www.example.com", "/de/5", "example.com/de/", "block"),
        3: ("x.org", "/fr/1", "org/fr/", "allow"),
        4: ("bad.example.com", "/p/1.html", None, "block"),
        5: ("www.bad.example.com", "/p/1/", None, "block"),
        6: ("bad.example.com", "/p/2", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("notnet", "/x", None, "allow"),
        10: ("h", "", None, "allow"),
    }
    assert url_filter.filter_urls(pages.limit(0), listed.limit(0)).count() == 0


def test_leaked_passages_are_found_also_when_reworded(spark, odd_docs, no_docs):
    items = [(i, prose(900 + i, 40)) for i in range(30)]
    changed = items[3][1].split()
    changed[5:5], changed[20] = ["really"], "swapped"
    texts = [prose(i, 300) for i in range(60)]
    texts[4] += " " + items[1][1].upper() + " " + prose(70, 50)
    texts[9] = prose(71, 500) + "\n" + " ".join(changed) + " " + texts[9]
    texts[12] = items[7][1]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (None, "x"), (77, None), (78, " ")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in latent_decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(4, 1), (9, 3), (12, 7)}
    kept = latent_decontamination.keep_uncontaminated(docs, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == set(range(60)) - {4, 9, 12}
    assert latent_decontamination.keep_uncontaminated(odd_docs, benchmark).count() == odd_docs.count()
    assert latent_decontamination.benchmark_leaks(no_docs, benchmark).count() == 0
    assert latent_decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_copies_are_found_however_many_passages_there_are(spark):
    """Two thousand made-up passages, each copied into one document; the last item has two texts."""
    rng = np.random.default_rng(0)

    def text(size):
        return " ".join(f"w{n}" for n in (20_000 * rng.random(size) ** 2).astype(int))

    items = [(i, text(40)) for i in range(2000)]
    docs = [(i, f"{text(60)} {passage} {text(50)}") for i, passage in items] + [(5000 + i, text(150)) for i in range(500)]
    items.append((1999, items[-1][1] + " again"))
    found = latent_decontamination.benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(2000)]
