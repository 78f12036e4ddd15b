"""Article text is kept whole, and everything around it goes."""

import time

from larder.llm.html import _parse, extract_main_text

SCHEMA = "page_id long, url string, html string, host string, template int"


def texts(spark, rows):
    found = extract_main_text(spark.createDataFrame(rows, SCHEMA)).select("row.page_id", "main_text").collect()
    return {r.page_id: r.main_text for r in found}


def test_marked_articles(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
      <nav><a href="/x">menu</a></nav><div class="ad">buy</div><!-- <p>no</p> -->
      <article><header>by me</header><h1>A &amp;  B&lt;c&gt;</h1><p><b>One<br><p>two <i>thr</i>ee&nbsp;
      4</p><div class="comments"><p>first!</p></div><ul><li>x<li>y</ul>tail</article><footer>&copy; f</footer>"""
    same = "<article><p>Shared by every page of the site.</p></article>"
    rows = [(1, "http://a.example/1", page, "x", 1), (2, None, None, None, None), (3, "", "", "x", 1)]
    rows += [(4, "http://a.example/2", page[: page.index("tail") + 2], "x", 1), (5, "x", "just text", "x", 1)]
    rows += [(6, "x", "a < b <3 and <p>c > d <", "x", 1), (7, "u", "<p>" + "long words " * 50_000, "x", 1)]
    rows += [(10 + i, "http://b.example/", f"<p>{i}</p>{same}", "x", 1) for i in range(9)]
    found = texts(spark, rows)
    assert found[1] == "A & B<c>\nOne\ntwo three 4\nx\ny\ntail"
    assert found[4] == "A & B<c>\nOne\ntwo three 4\nx\ny\nta"
    assert (found[2], found[3], found[5], found[6]) == ("", "", "just text", "a < b <3 and\nc > d <")
    assert found[7] == ("long words " * 50_000).strip()
    assert {found[10 + i] for i in range(9)} == {"Shared by every page of the site."}


def test_recurring_subtrees_are_template(spark):
    page = "<body><div><div>Our site <b>name</b></div><p>Story {} is new.</p></div><div><p>Call us</p></div></body>"
    rows = [(i, f"https://a.example:80/{i}", page.format(i), "x", 1) for i in range(6)]
    rows += [(10 + i, f"https://b.example/{i}", page.format(i), "x", 1) for i in range(3)]
    rows += [(20 + i, f"https://c.example/{i}", page.format("c"), "x", 1) for i in range(9)]
    found = texts(spark, rows)
    assert [found[i] for i in range(6)] == [f"Story {i} is new." for i in range(6)]
    assert found[10] == "Our site name\nStory 0 is new.\nCall us"
    assert found[20] == "Our site name\nStory c is new.\nCall us"


def test_template_boxes_in_marked_articles(spark):
    page = "<article><h2>Method</h2><p>Story {}.</p><div class='x1'><p>Read our <a>magazine</a></p></div></article>"
    rows = [(i, f"https://a.example/{i}", page.format(i), "x", 1) for i in range(6)]
    same = "<p>{}</p><article><div><p>The same story.</p></div></article>"
    rows += [(10 + i, f"https://b.example/{i}", same.format(i), "x", 1) for i in range(6)]
    found = texts(spark, rows)
    assert [found[i] for i in range(6)] == [f"Method\nStory {i}." for i in range(6)]
    assert {found[10 + i] for i in range(6)} == {"The same story."}


def test_large_hosts_keep_repeated_headings(spark):
    page = "<div><p>About us</p></div><div><h2>{}</h2><p>Story {}.</p></div>"
    rows = [(i, f"https://a.example/{i}", page.format(f"Part {i % 10}", i), "x", 1) for i in range(80)]
    assert texts(spark, rows) == {i: f"Part {i % 10}\nStory {i}." for i in range(80)}


def test_names_on_whole_pages_and_articles(spark):
    pages = [
        "<body class='has-sidebar'><p>text</p></body>",
        "<html class='no-ads'><body class='header-fixed sidebar'><p>text</p><div class='sidebar'>more</div></body>",
        "<article class='post comments-open share'><p>text</p><article class='comment'>first!</article></article>",
        "<main id='share'><div class='share-price'>text</div></main>",
    ]
    assert texts(spark, [(i, "u", page, "x", 1) for i, page in enumerate(pages)]) == dict.fromkeys(range(4), "text")


def test_unusual_tags_lose_no_text(spark):
    pages = [
        "<p>a<svg/>b</p>",
        "<p>a<svg width=1 />b</p><title-card>c</title-card>",
        "<p>a</p><svg>b</p>",
        "<a title=it's>a</a> <p>it's <i x='>'>b</i>",
        "<p>a</p><iframe src=x>no</iframe><SCRIPT>var a = '<p>no</p>'</script ><p>b</p><script>no",
        "<p>a <b title='unclosed>b</b> c</p>",
    ]
    wanted = ["ab", "ab\nc", "a\nb", "a\nit's b", "a\nb", "a b c"]
    assert texts(spark, [(i, "u", page, "x", 1) for i, page in enumerate(pages)]) == dict(enumerate(wanted))


def test_compound_names(spark):
    gone = "comment-list cookie-banner site-footer ad-slot siteHeader related-posts post-comments comment_12 newsletter-signup"
    kept = "share-price post-header entry-header has-sidebar commentary headers adspace2go notice-period"
    box = "<div class='{0}'>{0}</div>"
    page = "".join(map(box.format, [*gone.split(), *kept.split()]))
    assert texts(spark, [(1, "u", page, "x", 1), (2, "u", f"<article>{page}</article>", "x", 1)]) == dict.fromkeys((1, 2), "\n".join(kept.split()))


def test_long_malformed_pages_take_little_time():
    parts = ["<a ", "<div>", "<b>", "<b><p>", "<title>", "<a b='", "</p>", "<!", "<ul><li>", "<!--", "<b></i>"]
    start = time.time()
    for part in parts:
        _parse(part * (1_000_000 // len(part)))
    assert time.time() - start < 60


def test_takes_an_empty_table(spark):
    assert texts(spark, []) == {}
