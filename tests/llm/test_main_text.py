"""Article texts of small made-up pages."""

import pytest

pytest.importorskip("workforce.llm")

from workforce.llm.main_text import main_text, read_blocks


def page(n, body):
    return (f'<!DOCTYPE html><html><head><title>T{n}</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="single-comment-page">'
            f'<nav><ul><li><a href="/x">Menu</a></ul></nav><!-- ad <p>no</p> --><div class="top ad">Buy {n} <div>now</div> more</div>{body}'
            f'<div id=comments><p>reader {n}</p></div><form>Mail <input></form><footer>&copy; {n}</footer></body></html>')


def texts(spark, rows):
    return {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect() if r.n_chars == len(r.text)}


def test_markup_alone(spark):
    rows = [
        (1, "http://a.example/1", page(1, "<article><h1>A &amp;\n B</h1><p><b>Some <i>bold</i>er\ttext.<br>next<p>Unclosed &lt;p&gt; &#x1F600;</article>")),
        (2, "http://b.example/1", page(2, "<div><p>No article</p><table><tr><td>cell<td>other</table></div>")),
        (3, None, None), (4, "x", ""), (5, "http://c.example", "plain < text & more"), (6, "http://c.example", "<div class='sidebar'>never closed <p>x"),
        (7, "http://d.example", "<main><header><h1>Kept</h1></header>" + "<p>long</p>" * 20000 + "</main>"),
    ]
    assert texts(spark, rows) == {
        1: "A & B\n\nSome bolder text. next\n\nUnclosed <p> 😀", 2: "No article\n\ncell\n\nother", 3: "", 4: "", 5: "plain < text & more", 6: "",
        7: "Kept" + "\n\nlong" * 20000}


def test_template_of_a_host_is_deduced_from_its_pages(spark):
    # No element says what it is: only comparing pages tells the articles from the frame around them.
    frame = "<html><body><div class=a><p>Daily News</p><p>Since 1900</p></div><div class=b><p>{}</p><p>{}</p></div><div class=c><p>{}</p><p>Printed here</p></div></body></html>"
    rows = [(n, "https://news.example/" + str(n), frame.format(f"story {n} " * 30, f"end {n * n} " * 9, n % 7)) for n in range(40)]
    assert texts(spark, rows) == {n: ("story %d " % n * 30).strip() + "\n\n" + ("end %d " % (n * n) * 9).strip() for n in range(40)}


def test_copies_of_an_article_are_no_template(spark):
    html = "<html><body><div><p>Daily News</p><p>Since {}</p></div><article><h1>{}</h1><p>{}</p></article></body></html>"
    story = lambda n: (f"head {n}", f"story {n} " * 20 + "end")
    rows = [(n, f"https://copies.example/?page={n}", html.format(n, *story(max(n, 40)))) for n in range(60)]
    assert texts(spark, rows) == {n: "\n\n".join(story(max(n, 40))) for n in range(60)}


@pytest.mark.parametrize("html", [
    "<div class='layout has-sidebar'><div>{}</div></div>", "<article class='post has-comments'>{}</article>", "<div class='content no-sidebar'>{}</div>",
    "<div class=page-with-header>{}</div>", "<article class='post share'>{}</article>", "<div class='page sidebar'><article>{}</article></div>",
    "<div class='page widget'>{}<div class=sidebar>no</div></div>",
    "<div class='page social'><main>{}</main><div id=comments><article>a reader</article></div></div><div class=sidebar><article>no</article></div>"])
def test_names_never_hide_the_article(html):
    assert [b.text for b in read_blocks(html.format("<h1>Head</h1><p>A long story</p>") + "<div class='site-footer'>no</div>")] == ["Head", "A long story"]


def test_headline_and_lead_outside_the_body_element(spark):
    html = ("<html><body><div class=top><p>Daily News of the whole wide world</p><p>Since 1900</p></div><div class=post><h1>Head {0}</h1><p>By us</p>"
            "<p class=lead>Lead {0}</p><div class=body><p>{1}</p></div></div><div class=end><p>{0}</p><p>Printed here</p></div></body></html>")
    rows = [(n, f"https://post.example/{n}", html.format(n, f"story {n} " * 40)) for n in range(30)]
    assert texts(spark, rows) == {n: f"Head {n}\n\nLead {n}\n\n" + ("story %d " % n * 40).strip() for n in range(30)}


@pytest.mark.parametrize("html, blocks", [
    ('<article data-title="The hidden cost of rent"><p>Rent</p></article>', ["Rent"]),
    ('<p>We found <a title="a hidden gem" href=x>a cafe</a> there</p>', ["We found a cafe there"]),
    ('<p>See <a class="related">this study</a> today.</p>', ["See this study today."]),
    ('<p><a class="related">This study</a> says so.</p><p><a class="related">Read on</a></p><p>End', ["This study says so.", "End"]),
    ('<p>Well <span class="sponsored">Buy <span>now</span></span>done</p>', ["Well done"]),
    ('<p><span class="share">Share<p>Next</p><p>Last</p>', ["Next", "Last"]),
    ('<a class="related"><div>Other story</div></a><p>Text</p>', ["Text"]),
    ('<p hidden>a</p><p aria-hidden="true">b</p><p style="color:red; display: none">c</p><p aria-hidden=false data-hidden=1>d</p>', ["d"]),
])
def test_only_hidden_elements_and_those_around_an_article_go(html, blocks):
    assert [b.text for b in read_blocks(html)] == blocks


def test_blocks_know_their_article():
    assert [b.article for b in read_blocks("<p>x</p><article><p>y</p></article><p>z")] == [False, True, False]


def test_empty_table(spark):
    assert texts(spark, []) == {}
