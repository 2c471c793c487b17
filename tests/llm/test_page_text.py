"""The web pages here are made up for the test."""

from pyspark.sql import functions as F

from orderlake.llm.page_text import extract, main_text, train_tree

TREE = train_tree()

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this page better for all of you.</div>
<article><h1>Boats &amp; salt</h1><p>The <b>first</b>
 part&nbsp;here.<br>Same block.<p>Short.<!-- <p>not shown</p> --><ul><li>One</li><li>Two &#169;</li></ul>
<form><label>Mail</label><input><button>Send</button></form><div class='ad banner'>Buy boats now</div></article>
<section id="comments"><p>I liked this article about boats and salt very much indeed.</p></section>
<aside><p>Other things to read in the sidebar of this page today.</p></aside><footer>&copy; us</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE, TREE) == "Boats & salt\nThe first part here. Same block.\nShort.\nOne\nTwo ©"


def test_short_end_of_an_article_before_links():
    links = "<nav><a href='/a'>More</a></nav>"
    page = f"<article><h2>Salt</h2><p>{'plain words ' * 20}</p><p>The end.</p></article>{links}"
    assert main_text(page, TREE).split("\n")[::2] == ["Salt", "The end."]


def test_page_without_article_markup():
    body = "".join(f"<p>{'many plain words stand in this paragraph ' * 4}</p>" for _ in range(3))
    page = f"<div><a href='/'>Home</a></div><div><a href='/x'>News</a></div>{body}<div><a href='/y'>Imprint</a></div>"
    assert main_text(page, TREE).count("\n") == 2 and "Home" not in main_text(page, TREE)


def test_density_decides_where_markup_says_nothing():
    """The same words are text or not, by the share of them in links and by what stands around them."""
    words = "some plain words about salt and boats on the sea " * 2
    around = f"<div>{'many plain words stand in this paragraph ' * 8}</div>"
    linked = f"<div><a href='/x'>{words}</a></div>"
    assert words.strip() in main_text(around + f"<div>{words}</div>" + around, TREE)
    assert words.strip() not in main_text(around + linked + around, TREE)
    short = "<div>Read this too</div>"
    assert "Read this" in main_text(around + short + around, TREE)
    assert "Read this" not in main_text(linked + short + linked, TREE)


def test_article_text_with_telling_names_formulas_and_open_links():
    page = "<article><p class='share-price'>It fell.<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.<p class='ad'>Buy!</article>"
    assert main_text(page, TREE) == "It fell.\nLet x=2."
    body = "".join(f"<p>{'many plain words stand in this paragraph ' * 4}</p>" for _ in range(3))
    for start in ("<a name='top'>", "<p><a href='/x'>Start</p>"):
        assert main_text(start + body, TREE).count("many plain words") == 12
    card = f"<a href='/y'><div>{'teaser words ' * 9}</div><div>{'more of them ' * 9}</div></a>"
    assert "teaser" not in main_text(body + card, TREE) and "more of" not in main_text(body + card, TREE)


def test_broken_and_empty_pages():
    assert main_text(None, TREE) == main_text("", TREE) == main_text("<nav>x</nav>", TREE) == ""
    assert main_text("<article><p>a < b and c<p>open <i>end", TREE) == "a < b and c\nopen end"
    assert main_text("<article><p>kept</p><script>never closed <p>x</p>", TREE) == "kept"
    assert main_text("<article><p title='a>b'>" + "long " * 50_000, TREE) == " ".join(["long"] * 50_000)


def test_column(spark):
    rows = spark.createDataFrame([(1, PAGE), (2, None)], "page_id long, html string").select("page_id", extract(F.col("html")).alias("text")).collect()
    assert {r.page_id: r.text for r in rows} == {1: main_text(PAGE, TREE), 2: ""}
