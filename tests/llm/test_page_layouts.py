"""Articles within layout elements, and broken pages.  All pages are made up for the test."""

import time

import pytest

from flowseq.llm import html_text

TITLE = "A quiet harbour town"
STORY = ["The ferry leaves the harbour at seven each morning, and by then the bakers have been awake for hours already.",
         "Nobody in the town can say when the old lighthouse was last painted, though everyone agrees that it was white."]
ARTICLE = f"<h1>{TITLE}</h1><p>{STORY[0]}</p><p>{STORY[1]}</p>"
TEXT = "\n".join([TITLE, *STORY])
REMARK = "I have lived here for forty years and I can tell you that the lighthouse was painted in the year of the flood."


def text_of(page):
    blocks = html_text.read_blocks(page)
    return html_text.article_text(blocks, html_text.best_container(blocks))


@pytest.mark.parametrize("name", ["has-sidebar", "with-sidebar", "no-sidebar", "comments-open", "share-enabled", "search-results", "related-content"])
@pytest.mark.parametrize("body", [ARTICLE, ARTICLE.replace("h1", "h2")])
def test_articles_within_layouts_stay(name, body):
    assert text_of(f'<body><nav>Menu</nav><div class="layout {name}"><div class="content">{body}</div></div></body>').split("\n") == TEXT.split("\n")


def test_sections_and_bylines_stay():
    page = f'<main><h1>{TITLE}</h1><p class="byline">By Ada Example</p><p>{STORY[0]}</p><section id="discussion"><p>{STORY[1]}</p></section></main>'
    assert text_of(page) == f"{TITLE}\nBy Ada Example\n{STORY[0]}\n{STORY[1]}"


@pytest.mark.parametrize("names", ['class="comments"', 'id="comments"', 'class="comment-list"', 'id="respond"', 'class="site-footer"', 'class="ad"',
                                   'class="cookie-notice"', 'class="sidebar left"', 'class="related-posts"', 'role="navigation"', 'class="share-buttons"',
                                   'class="newsletter-signup"', 'class="ad-slot-3"', 'id="main-menu"'])
def test_furniture_goes(names):
    assert text_of(f"<body><div>{ARTICLE}<div {names}><p>{REMARK}</p><p>{REMARK}</p><p>{REMARK}</p></div></div></body>") == TEXT


def test_short_notes_do_not_bring_back_comments():
    assert text_of(f'<body><h2>Closed today</h2><div class="comments"><p>{REMARK}</p></div></body>') == "Closed today"


def test_short_notes_do_not_bring_back_adverts():
    advert = f'<div class="ad">{REMARK}</div>'
    assert text_of(f"<body>{advert}<article><h1>Closed today</h1><p>Until noon.</p></article></body>") == "Closed today\nUntil noon."
    assert text_of(f"<body>{advert}<p>Until noon.</p></body>") == "Until noon."


@pytest.mark.parametrize("part", ["<a ", '<a href="', "<div>", "<script ", "<a '", "<!x ", "<p>x<b>", '<div class="menu">', "</p", "&", "<p =", "< "])
def test_broken_pages_take_no_longer(part):
    started = time.process_time()
    text_of(f"<article>{ARTICLE}</article>" + part * (1_000_000 // len(part)))
    assert time.process_time() - started < 20


def test_many_hosts(spark):
    pages = spark.createDataFrame([(i, f"https://host{i % 3}.test/{i}", "p") for i in range(50)], "page_id long, url string, html string")
    pages = pages.selectExpr("*", "concat('host', page_id % 3) as host")
    paths = spark.createDataFrame([("host0", "body"), ("host1", "main")], "host string, container string")
    columns = ["page_id", "host", "container"]
    few, many = (sorted(html_text.with_containers(pages, paths, most).select(columns).collect()) for most in (10, 1))
    assert few == many and len(few) == 50 and few[2]["container"] is None
