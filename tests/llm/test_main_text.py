"""Main text of made-up pages, with and without telling markup, and of broken ones."""

import time

from scorewright.llm.main_text import extract_main_text, main_text

FLOOD = (
    "The river rose by two metres in the night, and the <a href='x'>town</a> of Ambria &amp; its fields lay under water until noon.",
    "Nobody was hurt.",
    "Repairs will take until the end of the summer, said the mayor on Monday&nbsp;morning to the press.",
)
PLAIN = [
    "The river rose by two metres in the night, and the town of Ambria & its fields lay under water until noon.",
    "Nobody was hurt.",
    "Repairs will take until the end of the summer, said the mayor on Monday morning to the press.",
]
MENU = "<a href='/'>Home</a> <a href='/n'>News</a>"


def test_article_markup():
    page = f"""<!DOCTYPE html><title>T</title><style>p > a {{}}</style><script>if (a<b) x("</p>")</script>
    <nav>{MENU}</nav><!-- <p>hidden</p> --><div class="ad">Buy this made-up thing today, it is cheaper than ever before.</div>
    <article><header><h1>Flood &quot;over&quot;</h1></header><p><b>{FLOOD[0]}<br><p>{FLOOD[1]}</p>
    <form><label>Mail</label><input> Write to us</form><aside>Also read this other piece about the harvest.</aside>
    <p>{FLOOD[2]}</article><section id="comments"><article><p>{FLOOD[0]}</p></article></section>
    <footer>&copy; Ambria Times</footer>"""
    assert main_text(page).split("\n") == ['Flood "over"', *PLAIN]


def test_pages_without_telling_markup():
    page = f"<div>{MENU}</div><div><h2>Flood</h2><p>{'<p>'.join(FLOOD)}</div><ul><li><a>More</a><li><a>Older</a></ul><div>{MENU}</div>"
    assert main_text(page).split("\n") == ["Flood", *PLAIN]
    assert main_text(f"<form id=all><div>{MENU}</div><p>{'<p>'.join(FLOOD)}</form>").split("\n") == PLAIN


def test_nothing_to_keep():
    assert [main_text(page) for page in (None, "", "<", "<p", "<nav>x</nav>", "<script>x", "<!-- x")] == [""] * 2 + ["<"] + [""] * 4


def test_broken_markup_takes_linear_time():
    begun = time.time()
    for part in ("<!--", "<a ", '<a b="', "<a b='\">", "&", "</", "<!", "<script></s", "<label>x", "<div>x", "<a", "<p class "):
        main_text(part * 30_000)
        main_text(part * 30_000 + ">" + part * 30_000)
    assert time.time() - begun < 30


def test_columns_are_kept(spark):
    rows = [(1, "u", f"<article><p>{text}</article>", "old") for text in FLOOD] + [(2, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert sorted(r["text"] for r in found.collect()) == sorted(["", *PLAIN])
    assert extract_main_text(pages.limit(0)).count() == 0
