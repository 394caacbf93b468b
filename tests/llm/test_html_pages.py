"""Main text of pages that a host serves several times; all pages are made up for the test."""

from tickflow.llm import html_text


def test_copies_of_a_page_are_no_boilerplate(spark):
    menu = "<div>home about contact privacy terms help jobs press blog</div>"
    story = "one story that is served at several addresses of the same host"
    pages = [(i, f"http://a.example/{i}", f"<body>{menu}<div>{story}</div>") for i in range(4)]
    pages += [(i, f"http://a.example/{i}", f"<body>{menu}<div>page{i} alone{i}</div>") for i in range(4, 7)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: story if i < 4 else f"page{i} alone{i}" for i in range(7)}
