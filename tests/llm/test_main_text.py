"""Main text of small pages, invented for these tests."""

from __future__ import annotations

import time

from docsnap.llm.main_text import extracted, main_text

PROSE = "The boat is on the river and it was there for most of the day, as they had said it would be. "


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
    <header><h2>Site</h2></header><nav><ul><li><a href=/a>Menu</a><li>More</ul></nav>
    <div class="cookie-notice">{PROSE}</div><div class=ad>{PROSE}</div>
    <article><header><h1>Fish &amp; chips</h1></header><!-- <p>no</p> --><p>A <b>short</b>\n one<br>here.
    <p>{PROSE}<script>var a = "</p><p>no";</script><p>&#233;t&eacute; &lt;b&gt; &amp<ul><li>One<li>Two</ul>
    <ul><li><a href="/x">Linked elsewhere</a></li></ul><form><p>Your name</p><input value="x>y"></form>
    <aside><p>{PROSE}</p></aside><section id="comments"><p>{PROSE}</p></section><p>End.</p></article>
    <div id=sidebar><p>{PROSE}</p></div><footer>&copy; {PROSE}</footer></body></html>"""
    assert main_text(page).split("\n") == [
        "Fish & chips", "A short one here.", PROSE.strip(), "été <b> &", "One", "Two", "Linked elsewhere", "End."]


def test_short_blocks_follow_their_neighbours():
    page = f"<body><div>Home</div><ul><li><a href=/>Start page of it</a></ul><div>Today</div><h1>Title</h1><p>{PROSE}</p><p>Yes.</p><p>{PROSE}</p><div>{'x1 ' * 90}</div><p>All rights</p></body>"
    assert main_text(page) == "\n".join(["Title", PROSE.strip(), "Yes.", PROSE.strip()])


def test_broken_pages():
    assert main_text("") == main_text("<p>") == main_text("<!-- never closed <p>text") == main_text("<script>never closed") == ""
    assert main_text(f"<article><p>{PROSE}<svg><p>More") == PROSE.strip() + "\nMore"
    assert main_text(f"<article><p>{PROSE}<![odd[x]]> < 3 <b") == PROSE.strip() + " < 3 <b"
    assert main_text("<article><p>" + "<b>a</b> " * 20000).count("a") == 20000
    assert main_text("<div>" * 3000 + f"<p>{PROSE}") == PROSE.strip()


def test_names_that_only_contain_a_word_for_side_parts():
    for name in ("has-sidebar", "content no-sidebar", "sidebar-layout-off"):
        assert main_text(f'<div class="{name}"><article><p>{PROSE}</p></article></div>') == PROSE.strip()
    assert main_text(f'<article><p class="related-work">Earlier work.</p><div class="related-posts"><p>{PROSE}</div><p>End.</article>') == "Earlier work.\nEnd."
    assert main_text(f'<div id="comments"><article><p>{PROSE}</p></article></div>') == ""


def test_links_inside_the_article_are_kept():
    page = f'<article><h1><a href="/x">A linked heading</a></h1><p>{PROSE}<ul><li><a href="/s">A source</a></ul><p><a href="/t">&#67;&#97;&#116;s and dogs</a></article>'
    assert main_text(page) == f"A linked heading\n{PROSE.strip()}\nA source\nCats and dogs"


def test_references_are_decoded_within_their_piece_of_text():
    assert main_text(f"<article><p>{PROSE}<p>&<b>lt;</b> &amp;lt;</article>") == f"{PROSE.strip()}\n&lt; &lt;"


def test_long_pages_without_tag_ends_take_no_more_than_their_length():
    for piece in ("<a ", "prose with a <b and c <d ", "<a '", "<svg>", "<script>x</script ", "<a 'x> "):
        start = time.process_time()
        main_text(piece * (1_000_000 // len(piece)))
        assert time.process_time() - start < 10
    assert main_text(f"<article><p>{PROSE}a <b and c <d") == f"{PROSE}a <b and c <d"


def test_column_with_nulls(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, f"<p>{PROSE}")], "page_id long, html string")
    assert [r.t for r in pages.orderBy("page_id").select(extracted(pages.html).alias("t")).collect()] == ["", "", PROSE.strip()]
