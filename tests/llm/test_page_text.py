"""Layout of small pages."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tessera.llm.page_text import extract_text, render


@pytest.mark.parametrize("html, text", [
    ("<p>One<p>two <b>bold</b>text<br>next", "One\n\ntwo boldtext\nnext"),
    ("<title>t</title><body>a<script>var t='</p>';</script> b<!-- c --><div hidden>d</div><i style='display: none'>e</i>", "a b"),
    ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>e", "- a\n- b\n  1. c\n  2. d\n\ne"),
    ("<table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td><td>22</table>after", "Name       N\nlong name  1\n           22\n\nafter"),
    ("<table><tr><td>menu<td><p>One<p>two<ul><li>a<li>b</ul><tr><td>x<td>y</table>", "menu\nOne\n\ntwo\n\n- a\n- b\nx     y"),
    ("<pre>a\n  b</pre>&copy; &amp;x", "a\n  b\n\n© &x"),
    ("a </span></p></td> <div>b", "a\nb"),
    ("<html><head><title>T</title><p>Hello", "Hello"),
    ("<head>\n<meta charset=utf-8><style>p {}</style>\n<noscript><img src=x>n</noscript><template><p>t</template>\nHello <b>you</b>", "Hello you"),
    ("<head><title>T</title></head><body>a<p>b", "a\n\nb"),
    ("a<div style='visibility:hidden'>b<ul><li>c<li style='visibility: visible'>d</ul></div>e", "a\n\n- d\n\ne"),
    ("a<div style='display:none'>b<i style='display:inline;visibility:visible'>c</i></div>d", "ad"),
    ("<style>/* .b{} */ .x, p#y {color:red; display : none} @media print {.z{display:none}} p .q{display:none}</style><b class='w x'>1</b><b class=z>2</b><p id=y>3</p><p>4 <i class=q>5</i>", "2\n\n4 5"),
    ("<style>.x{display:none} .x.on{display:block} i{display:none!important}</style><b class=x>1</b><b class='on x'>2</b><b class=x style='display:inline'>3</b><i style='display:inline'>4</i>", "23"),
    ("", ""), ("<p> </p>", ""), ("<table><td>x</table>", "x"),
])
def test_layout(html, text):
    assert render(html) == text


@given(st.lists(st.sampled_from("<p> </p> <table> <tr> <td> </td> </table> <ul> <li> </ul> <pre> </pre> <ol> <div> </div> <dt> word &lt; <br> <x".split(" ")), max_size=30))
def test_any_markup_renders(parts):
    assert render("".join(parts)).count("word") == "".join(parts).count("word") or "<x" in parts


def test_pages(spark):
    rows = [(1, "u", "<p>a"), (1, None, None), (None, "u", ""), (3, "v", "<div>" * 20000 + "deep"), (4, "w", "<p>" + "word " * 50000)]
    got = extract_text(spark.createDataFrame([(h, u, i, 5) for i, u, h in rows], "html string, url string, page_id long, text int"))
    assert sorted(len(r.text) for r in got.collect()) == [0, 0, 1, 4, 249999]
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_a_long_cell_leaves_the_table_in_proportion():
    html = "<table><tr><td>" + "long " * 5000 + "<td>1" + "<tr><td>a<td>2" * 3000 + "</table>"
    assert len(render(html)) < len(html)


def test_stray_end_tags_cost_little():
    start = time.perf_counter()
    assert render("<i><table>" + "<b>x" * 30000 + "</i></u>" * 30000) == "x" * 30000
    assert time.perf_counter() - start < 10
