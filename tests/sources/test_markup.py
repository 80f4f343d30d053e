"""Test that HTML parsing matches browser behaviour, using synthetic malformed markup."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airside.sources.markup import find_tables, find_texts


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<P CLASS=x>a<p class='x'>b</P>c", ["a", "b"]),
        ("<div><p class=x>a</div>b", ["a"]),
        ("<p class=x>a<ul><li>b</ul>", ["a"]),
        ("<p class=x> a<b>b</b><br>c&nbsp;\n&amp;&#233; </p>", ["abc &é"]),
        ("<p class=x>1 < 2 &lt;b&gt; &am<i></i>p;", ["1 < 2 <b> &amp;"]),
        ("<p class=x>a</span></td>b</body>c", ["abc"]),
        ("<p title='a>b' data-class=y class=x class=z>a", ["a"]),
        ("<p title='class=x'>a<p class='x y'>b<p class=X>c", []),
        ("<!-- <p class=x>a --><script>'<p class=x>b'</SCRIPT ><p class=x></p>", [""]),
        ("<p class=x>a<style>b</style>c<!-- cut off <p class=x>d", ["ac"]),
        ("<p class=x>a<p class=x", ["a"]),
        ("<svg><title/><g><script/></g></svg><svg/><p class=x>a", ["a"]),
        ("<svg></svg><title/><p class=x>a", []),
        ("<p class=x>a<textarea><p class=x>&lt;</TEXTAREA>b", ["a<p class=x><b"]),
        ("<template><template></template><p class=x>a</template><p class=x>b", ["b"]),
        ("<p class=x>a<iframe><p class=x>b</iframe>c", ["ac"]),
        (None, []),
    ],
)
def test_extracts_element_text(html, texts):
    assert find_texts(html, [("p", "x")]) == [texts]


@pytest.mark.parametrize(
    ("html", "grids"),
    [
        ("<table><td>a<td><tr><td>b</table><td>c", [[["a", ""], ["b"]]]),
        (
            "<table><tr><td rowspan=2 colspan=2>a<td>b<tr><td>c",
            [[list("aab"), list("aac")]],
        ),
        (
            "<table><tr><td>a<td>b<td rowspan=9>c<tr><td>d",
            [[["a", "b", "c"], ["d", None, "c"]]],
        ),
        (
            "<table><tr><td rowspan=0 colspan=0>a<tr><td colspan=x>b",
            [[["a"], ["a", "b"]]],
        ),
        ("<table><tr><td>a<table><tr><td>b</table>c<td>d", [[["abc", "d"]], [["b"]]]),
        ("<table><tr><td><div><b>a<td>b</div>c</table>", [[["a", "bc"]]]),
        ("<table><caption>a<tr><td>b</tr><table><tr><td>c", [[["b"]], [["c"]]]),
    ],
)
def test_extracts_table_grids(html, grids):
    assert [[cells for _, cells in rows] for *_, rows in find_tables(html)] == grids


def test_extracts_table_classes_path_and_header_flags():
    ((classes, path, rows),) = find_tables(
        "<section><div><p>a<table class=' a b'><thead><tr><td>1<tbody><tr><th>2<tr><th>3<td>4"
    )
    assert (classes, path) == (["a", "b"], "/section/div")
    assert [is_header for is_header, _ in rows] == [True, True, False]


def test_finds_elements_in_deeply_nested_unclosed_tags():
    html = "<i><div>" + "<b>" * 20_000 + "</i>" * 20_000 + "<p class=x>a"
    assert find_texts(html, [("p", "x")]) == [["a"]]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<table> </table> <tr> </tr> <td> </td> <thead> <caption> <p> </p> <li> <a> < x".split()
        )
    )
)
def test_malformed_html_yields_one_table_per_start_tag(tokens):
    assert len(find_tables(" ".join(tokens))) == tokens.count("<table>")
