import time

import pytest
from pyspark.sql import functions as F

from strata.llm.layout import extract_text, visible_text

# Markup that the tests make up.
PAGES = [
    ("<p>a<p>b<div>c</div>d", "a\n\nb\n\nc\nd"),
    ("<ul><li>one<li>two<ul><li>x<li>y</ul><li>three</ul>after", "- one\n- two\n  - x\n  - y\n- three\n\nafter"),
    ("<ol><li>a</li><li>b</li></ol>", "1. a\n2. b"),
    ("<table><tr><th>Name<th>Age<tr><td>Alexander<td>3<tr><td colspan=2>wide<td>z</table>t",
     "Name       Age\nAlexander  3\nwide            z\n\nt"),
    ("<div hidden>no</div><span style='display: none'>no</span>yes<br>line", "yes\nline"),
    ("<title>t</title><script>if (a < b) {}</script><style>p{}</style>x &amp; y<!-- c -->", "x & y"),
    ("<pre>a  b\n  c\n\nd</pre>", "a  b\n  c\n\nd"),
    ("<table><td>1<table><td>in</table><td>2</table>", "1 in  2"),
    ("</p></div>stray ends", "stray ends"),
    ("<b>bo</b>ld <i> it </i>x", "bold it x"),
    ("<input type=hidden value=1><a href='a>b'>link</a>", "link"),
    ("<div hidden><div>no</div>no</div>yes", "yes"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d</table>", "a  b\n   c\nd"),
    ("<table><tr><td colspan=900000000>a<td>b<tr><td>c</table>", "a  b\nc"),
    ("<table>x<tr><td>1</table>", "x\n1"),
    ("<table><tr><td>" + "w" * 500 + "<td>b<tr><td>c<td>d</table>", "w" * 500 + "  b\nc  d"),
    ("<table><tr><td>" * 3000 + "deep", "deep"), ("<table>" * 3000 + "deep", "deep"),
    ("", ""), ("<div>" * 5000 + "deep", "deep"), ("<", "<"),
]


@pytest.mark.parametrize("page,text", PAGES)
def test_layout(page, text):
    assert visible_text(page) == text


def test_column_keeps_null_and_long_pages(spark):
    pages = [None, "", "<p>x</p>" * 20_000]
    df = spark.createDataFrame([(p,) for p in pages], "html string").coalesce(1)
    out = [r[0] for r in df.select(extract_text(F.col("html"))).collect()]
    assert out[:2] == [None, ""] and out[2].count("x") == 20_000


def test_time_grows_with_the_page_not_with_its_open_elements():
    """Every stray end tag would search all open elements if they were not counted."""
    def seconds(n):
        start = time.process_time()
        assert visible_text("<div>" * n + "</b></p>" * n + "x") == "x"
        return time.process_time() - start
    seconds(1000)
    assert seconds(40_000) < 5
