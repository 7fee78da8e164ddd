import pytest

from dwell.llm import htmltext, reputation


def test_held_out_pages():
    right = 0
    pages = [htmltext.example_page(seed) for seed in range(10_000, 10_100)]
    for html, text in zip(pages, htmltext.main_texts(pages, htmltext.fitted())):
        elements = htmltext.Page(html).elements
        right += text == "\n".join(t for _, t in sorted(t for e in elements if e.label == "1" for t in e.texts))
    assert right >= 85


def test_text_rules_and_odd_pages(spark):
    article = "<article><h1>A &amp; B</h1><p>One\n  two<br>three, and more text. <b>Bold</b>!<p>Next &eacute; one, with words.</article>"
    pages = [
        (1, f"<body><nav><a href='/'>Home</a></nav>{article}<footer>About us, in short.</footer></body>"), (2, None), (3, ""), (4, "plain"),
        (5, f"<body>{article}<div class='comments'><div class='comment'><p>I agree, fully. Well said!</p></div></div><script>let a = '<p>';</script>"),
        (6, "<div>" * 2000 + "deep words, here."), (6, "<div>" * 2000 + "deep words, here."), (None, "<p" + "x" * 50_000),
    ]
    rows = spark.createDataFrame([(i, "u", html, "extra") for i, html in pages], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in htmltext.extract(rows).collect()}
    want = "A & B\nOne two three, and more text. Bold!\nNext é one, with words."
    assert (got[1], got[2], got[3], got[4], got[5], got[6]) == (want, "", "", "plain", want, "deep words, here.")
    assert htmltext.extract(rows.limit(0)).count() == 0


def test_formulas_stay_in_their_sentence():
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow><annotation>E=mc^2</annotation></semantics></math>"
    page = htmltext.Page(f"<body><p>The energy is {formula} and so on.")
    assert [t for e in page.elements for _, t in e.texts] == ["The energy is E=mc2 and so on."]


@pytest.mark.parametrize("start", [
    "<head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title><style>p {}</style>", "<head><title>T<body>",
    "<head><noscript><img src=x>N</noscript><template><div>N</div></template><link href=x><body>", "<head><title>T</title></head><body>",
])
def test_a_head_may_lack_its_end(start):
    page = htmltext.Page(f"<!doctype html><html>{start}<p>One two.<p>Three.")
    assert [t for e in page.elements for _, t in e.texts] == ["One two.", "Three."]
    assert [t for e in htmltext.Page("<head><title>T</title>Only text").elements for _, t in e.texts] == ["Only text"]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://A.Example.ORG/es/x?y#z", "a.example.org", "/es/x", "example.org/es/", "block"),
    ("https://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"), ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("x://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"), ("http://b.com?q=://c", "b.com", "", None, "allow"),
    ("http://bad.net/fr/1", "bad.net", "/fr/1", None, "block"), ("http://once.net/", "once.net", "/", None, "allow"), ("no scheme/x", "", "", None, "allow"), (None, "", "", None, "allow"),
])
def test_page_verdicts(spark, verdicts, url, host, path, rule, verdict):
    assert verdicts[url] == (host, path, rule, verdict)


@pytest.fixture(scope="module")
def verdicts(spark):
    urls = ["http://A.Example.ORG/es/x?y#z", "https://example.org/en/17", "https://example.org/en/2", "x://notexample.org/es/", "http://b.com?q=://c",
            "http://bad.net/fr/1", "http://once.net/", "no scheme/x", None]
    # many bad pages on one host, a single one on another, good ones elsewhere
    labelled = ["http://bad.net/1"] * 40 + ["http://once.net/1"] + [f"http://good{i % 9}.net/1" for i in range(200)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, *labelled])], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([(i + len(urls), int("good" not in u)) for i, u in enumerate(labelled)], "page_id long, bad int")
    assert reputation.judge(pages.limit(0), outcomes.limit(0)).count() == 0
    return {urls[r.page_id]: (r.host, r.path, r.rule, r.verdict) for r in reputation.judge(pages, outcomes).where(f"page_id < {len(urls)}").collect()}
