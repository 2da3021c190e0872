"""Visible text of pages made up for the test."""

import pytest

from lakeload.llm.web_text import visible_text


@pytest.mark.parametrize(("page", "text"), [
    ("<head><title>t</title><p>text", "text"),
    ("<html><head><meta charset=x><style>p{}</style>\n text <b>too</b>", "text too"),
    ("<head><head><script>no</script><noscript><p>no</p></noscript><img alt=seen><p>text</head><body>more", "seen\n\ntext\n\nmore"),
    ("<head> <title>t</title> </head>text", "text"),
])
def test_what_may_not_stand_in_a_head_ends_it(page, text):
    assert " ".join(visible_text(page).split()) == " ".join(text.split())


@pytest.mark.parametrize(("attributes", "shown"), [
    ('title="The hidden cost of travel"', True), ("title='a hidden b' class=x", True), ('data-style="display:none"', True),
    ('title="style=display:none"', True), ('style="display:none; display:block"', True), ("hidden-by=x", True),
    ("hidden", False), ("HIDDEN=''", False), ('class="a" hidden="hidden"', False), ("style=display:none", False),
    ('style="color:red; Display : none !important; display:block"', False), ("style='visibility: hidden'", False),
])
def test_only_the_attributes_themselves_hide(attributes, shown):
    assert visible_text(f"a <span {attributes}>b</span>") == ("a b" if shown else "a")


def test_cells_keep_their_lines():
    page = """<table><tr><td>Menu<br>Home<td><p>One<p>Two<ul><li>a<li>b</ul><pre>x   y
  z</pre><table><tr><td>long name<td>1<tr><td>n<td>20</table><tr><td>end<td>1</table>after"""
    assert visible_text(page).split("\n") == [
        "Menu  One", "Home", "      Two", "", "      - a", "      - b", "", "      x   y", "        z", "",
        "      long name  1", "      n          20", "", "end   1", "", "after"]


def test_a_long_cell_beside_many_lines_is_not_padded():
    article, links = "word " * 1000, [f"link {i}" for i in range(500)]
    page = f"<table><tr><td><p>{article}<p>more<td>{'<br>'.join(links)}</table>"
    assert visible_text(page).split("\n") == [article.strip(), "", "more", "", *links]


def test_cells_that_span_rows_keep_their_column():
    page = """<table><tr><th rowspan=2>name<th colspan=2>size<th>end<tr><td>wide<td>high<td>e
        <tr><td rowspan=0>door<td>1<td>2<td>x<tr><td>3<td>4<td>y<tr><td>5<td rowspan=9><td>z</table>"""
    assert visible_text(page).split("\n") == [
        "name  size        end", "      wide  high  e", "door  1     2     x", "      3     4     y", "      5           z"]


def test_text_may_be_visible_inside_what_is_not():
    page = "a <div style='visibility:hidden'>b <i style=visibility:visible>c</i> d<img alt=e></div><p hidden><i style=visibility:visible>f</i>"
    assert visible_text(page).split() == ["a", "c"]


@pytest.mark.parametrize("page", [
    "<table><tr><td>" + "a" * 20000 + "<td>b" + "<tr><td>c<td>d" * 2000,
    "<table><tr>" + "<td>aaa" * 3000 + "<td>" + "<br>a" * 3000,
    "<table><tr>" + "<td>a" * 900 + "<tr><td colspan=999 rowspan=999><td>x" * 900,
    "<table><tr><td>aaaaaaaaaaaaaaaaaaaaaaaa<td>" * 400 + "<br>a" * 4000,
    "<ul><li>" * 3000 + "x<br>" * 3000,
], ids=["long cell", "many lines and columns", "spans", "nested tables", "nested lists"])
def test_layout_does_not_swell_a_page(page):
    assert len(visible_text(page)) < 25 * len(page)


@pytest.mark.parametrize("tags", ["<div>", "<b>", "<ul><li>", "<table><tr><td>", "<p><button><div>"])
def test_deep_nesting(tags):
    assert visible_text("first " + tags * 50_000 + "last").split() == ["first", *["-"] * ("<li>" in tags), "last"]
