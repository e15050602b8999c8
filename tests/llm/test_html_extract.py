import html as markup
import re
import time

from gridsurge.llm.html_extract import extract_main_text, main_text
from gridsurge.llm.queries import page_texts


def test_stored_pages(spark, data_root):
    for scale in ("sf0.01", "odd"):
        pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{data_root}/{scale}/pages.parquet").collect()}
        rows = page_texts(spark, f"{data_root}/{scale}").collect()
        assert len(rows) == len(pages)
        for r in rows:
            article = re.search("<article>(.*?)</article>", pages[r["page_id"]] or "", re.S)
            blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
            blocks = [" ".join(markup.unescape(re.sub("<br>", " ", b).replace("<b>", "")).split()) for b in blocks]
            assert r["text"] == "\n\n".join(b for b in blocks if b)
            assert r["n_chars"] == len(r["text"])


# Made-up pages.
STORY = "<h1>A &amp; B</h1><p>First  part<br>of\nit.<div class='share'>Tweet</div><p>Er.</p><ul><li>one<li>two</ul>"
WANT = "A & B\n\nFirst part of it.\n\nEr.\n\none\n\ntwo"


def test_marked_article():
    page = f"""<!doctype html><html><head><title>T</title></head><body class="has-sidebar"><header><p>Site</p></header>
    <nav><a href=/>Home</a></nav><div id="cookie-notice">We use cookies</div><main><article><header>{STORY}</header>
    <form><p>Mail</p></form><section id="comments"><article><p>Nice!</p></article></section></article></main>
    <aside>Side</aside><p>Outside</p><script>if (a < b) "</p>"</script><footer>&copy;</footer>"""
    assert main_text(page) == WANT


def test_unmarked_article():
    long = "A sentence that is long enough to be part of a story. " * 4
    page = f"""<body><div class=top><a href=/>Home</a> | <a href=/x>Other things</a></div><div>Menu</div><h2>Head</h2>
    <p>{long}</p><p>Er.</p><p>{long}</p><div class="footer">All rights reserved by somebody or other</div>"""
    assert main_text(page) == f"Head\n\n{long.strip()}\n\nEr.\n\n{long.strip()}"


def test_text_decides_where_the_article_is():
    long = "A sentence that is long enough to be part of a story. " * 4
    story = f"<div><h1>Head</h1><p>{long}</p><p>Er.</p><p>{long}</p></div>"
    want = f"Head\n\n{long.strip()}\n\nEr.\n\n{long.strip()}"
    teaser = "<article><a href=/x>Next</a></article>"
    assert main_text(f"<script>'<article>'</script><!-- <main> -->{story}") == want
    assert main_text(f"{story}<div class=related>{teaser}</div>") == want
    assert main_text(f"{story}{teaser}") == want
    assert main_text(f"{story}<div id=comments><article class=comment><p>{long}</article></div>") == want


def test_wrappers_and_code_are_kept():
    for wrapper in ("div class='content-sidebar-wrap'", "div class='has-sidebar'", "div class=sidebar", "form id=search"):
        end = wrapper.split()[0]
        assert main_text(f"<{wrapper}><article>{STORY}</article><div class=sidebar>Side</div></{end}><p>Out") == WANT
    assert main_text("<article><pre>x = 1 <span class='hljs-comment'># one</span></pre></article>") == "x = 1 # one"
    assert main_text("<article><p>a <span hidden>b</span>c</article>") == "a c"


def test_short_unmarked_texts():
    verse = ["Roses", "are red", "violets", "are blue"]
    assert main_text("<ul><li><a href=/>Home</a></ul><div>" + "".join(f"<p>{v}" for v in verse) + "</div>") == "\n\n".join(verse)
    long = "A sentence that is long enough to be part of a story. " * 4
    page = f"<nav>Menu</nav><div><p>Hi.</p><p>{long}</p><p><a href=/x>A link</a></p><p>{long}</p></div>"
    assert main_text(page) == f"Hi.\n\n{long.strip()}\n\nA link\n\n{long.strip()}"


def test_short_sections_of_unmarked_articles_are_kept():
    long = "A sentence that is long enough to be part of a story. " * 40
    first, last = "<h2>Before</h2><p>Short.</p>", "<h2>After</h2><p>Also short.</p>"
    want = f"Before\n\nShort.\n\n{long.strip()}\n\nAfter\n\nAlso short."
    rest = "<div>Menu</div>", "<div><a href=/>More</a></div><div>(c) Somebody</div>"
    for tag in ("section", "div"):
        parts = f"<{tag}>{first}</{tag}><{tag}><p>{long}</p></{tag}><{tag}>{last}</{tag}>"
        assert main_text(f"<body>{rest[0]}<div><h1>Title</h1>{parts}</div>{rest[1]}") == f"Title\n\n{want}"
    assert main_text(f"<body>{rest[0]}<div>{parts.replace('div>', 'section>')}</div>{rest[1]}") == want
    fair = "A section of two hundred characters. " * 6
    page = f"<body><div><h1>Title</h1><div><p>{long}</p></div><div><p>{fair}</p></div></div>{rest[1]}"
    assert main_text(page) == f"Title\n\n{long.strip()}\n\n{fair.strip()}"


def test_broken_pages_take_no_longer():
    began = time.process_time()
    for page in ("<a b" * 40_000, "<script " * 20_000, "<!x" * 50_000, "<div>text " * 8_000, '<p "' * 30_000):
        main_text(page)
    assert time.process_time() - began < 10


def test_adverts_and_comments_with_compound_names():
    for name in ("ad-slot", "google-ad", "ad-container", "gdpr-overlay", "user-comments-list"):
        assert main_text(f"<body><article>{STORY}<div class='{name}'><p>Buy this now.</p></div></article>") == WANT


def test_odd_pages(spark):
    assert main_text(None) == main_text("") == main_text("<article>") == ""
    assert main_text("<article><p>cut off <b") == "cut off <b"
    assert main_text("<article><p class=notice>no<p>yes<!-- x") == "yes"
    assert len(main_text("<article>" + "<p>ab" * 50_000)) == 4 * 50_000 - 2
    frame = spark.createDataFrame([(1, None, None, "t"), (1, "u", "<main>x", "t")], "page_id long, url string, html string, text string")
    assert sorted(r["text"] for r in extract_main_text(frame).collect()) == ["", "x"]
    assert extract_main_text(frame.limit(0)).count() == 0
