import random
from itertools import product

from ladderflow.llm.main_text import main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head>
<body class="has-sidebar"><header><a href="/">Site</a> The best site, by far, in the world.</header>
<nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
<div class="cookie-notice">We use cookies, as all sites do, to make this site better for you.</div>
%s
<aside><p>Read also this long and interesting story, which many readers liked.</p></aside>
<div id="comments"><p>Great article, I liked it a lot, thank you for writing it!</p></div>
<form><label>Name</label><input name=n><button>Send</button></form><footer>&copy; 2024, all rights reserved.</footer></body></html>"""


def test_article_is_kept_whole():
    body = """<article><header><h1>A  title &amp; more</h1></header><p>First paragraph,<br>with a <b>bold
    word</b> and a <a href=x>link</a>.<p>Short.</p><ul><li>One</li><li>Two</li></ul><div class="share">Share this</div><p>Last one.</article>"""
    assert main_text(PAGE % body) == ("A title & more\nFirst paragraph, with a bold word and a link.\nShort.\nOne\nTwo\nLast one.")


def test_page_without_article_element():
    body = "<div class='wrap'><h1>Title of the page</h1>" + "<p>A sentence with words, and more words, as articles have.</p>" * 3 + "<p>Yes.</p></div>"
    assert main_text(PAGE % body).split("\n") == ["Title of the page", *["A sentence with words, and more words, as articles have."] * 3, "Yes."]


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p> </p><script>x") == ""
    assert main_text("<article><p>cut off &am") == "cut off &am"
    assert main_text("<article>" + "<div>" * 3000 + "deep, but text." + "</b>") == "deep, but text."
    assert main_text("<article>" + "<p>word" * 20_000).count("word") == 20_000


def test_cut_is_minimal():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randrange(1, 8)
        costs = [rng.randint(-5, 5) for _ in range(n)]
        edges = [(a, b, rng.randint(0, 4)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def price(labels):
            return (sum(-c if x else c for c, x in zip(costs, labels)) / 2
                    + sum(w for a, b, w in edges if labels[a] != labels[b]))
        doubled = [c / 2 for c in costs]  # a label against its sign costs the absolute value
        best = min(price(x) for x in product([False, True], repeat=n))
        assert abs(price(minimum_cut([2 * c for c in doubled], edges)) - best) < 1e-9
