"""Test that HTML renders to its visible text. All markup, valid or malformed, is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicmill.llm.html_text import extract_text, render
from tests.llm.corpus import colliding_columns_preserved, with_colliding_columns
from tests.rows import collect_multiset, make_df

LONG_TEXT = "word " * 30 + "end"

HTML_TO_TEXT_CASES = {
    "<h1>Title</h1><p>One\n  two <b>th</b>ree<p>Four<div>five</div>six<br>seven": (
        "Title\n\nOne two three\n\nFour\n\nfive\nsix\nseven"
    ),
    "<p>a <i> b </i> c&nbsp;&nbsp;d &amp; &#x41; &copy 1 < 2": "a b c  d & A © 1 < 2",
    "a<br><br>b</br>c</p>d": "a\n\nb\nc\n\nd",
    "<h1>a<h2>b</h2>c<hr>d": "a\n\nb\n\nc\n\nd",
    "<p>x<pre>\n  if a:\n\n\t<b>b</b>\n</pre>y": "x\n\n  if a:\n\n\tb\n\ny",
    "<span style='display: block'>a</span>b<div style=display:inline>c</div>": "a\nbc",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=1>f</ol><li>g</ul>h": (
        "- a\n- b\n  9. c\n     d\n  10. e\n  1. f\n- g\n\nh"
    ),
    "<dl><dt>term<dd>one<dd>two<dt>next</dl>": "term\n  one\n  two\nnext",
    "<table><caption>Stock<tr><th>Item<th>Count<th>Note"
    "<tr><td>Pear tree<td align=right>7<td>雪<tr><td>雪雪<td><td>x</table>": (
        "Stock\nItem       Count  Note\nPear tree      7  雪\n雪雪              x"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide cell<tr><td>d<td hidden>no<td>e</table>": (
        "a  b  c\n   wide cell\nd  e"
    ),
    "<table>stray<tbody><tr><td>a<table><tr><td>b<td>c</table><td>d</table>": "stray\na b  c  d",
    f"<table><tr><td><p>{LONG_TEXT}<p>more<td>side</table>": f"{LONG_TEXT}\n\nmore\nside",
    "<script>if (a<b) x='</p>'</script><style>p{}</style><!-- <p>no --><template><p>no</template>yes": "yes",
    "<p hidden>no<p>a<li style='color:red; DISPLAY : none !important'>no<li>b": "a\n\n- b",
    "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>": "yes",
    "<details><summary>a</summary>no<p>no</details><details open>b</details><dialog>no</dialog>": "a\nb",
    "<a title='a > b' href=x>link</a><svg><title>no</title><path/><text>!</text></svg>": "link!",
    "a<img alt=no><input value=no>b": "ab",
    "<b><p>a</b>b</p></span></div>c<td>d": "ab\n\nc d",
    "text<a href='cut off": "text",
    "text<!-- cut off": "text",
    "&#" + "9" * 5_000 + ";": "\ufffd",
    " <html><head></head><body> </body>": "",
}


@pytest.mark.parametrize(
    ("html", "text"), HTML_TO_TEXT_CASES.items(), ids=range(len(HTML_TO_TEXT_CASES))
)
def test_renders_expected_text(html, text):
    assert render(html)[1] == text


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<ul><li>", "<table><td>"])
def test_deep_nesting_preserves_visible_text_and_omits_hidden_text(opening):
    text = render(f"{opening}x " * 3_000 + "<span hidden>secret</span>")[1]
    assert text.count("x") == 3_000 and "secret" not in text


TAGS = "p div b ul ol li dd table tr td th tbody caption pre br h1 a select option button".split()


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=40,
    )
)
def test_malformed_html_renders_each_visible_word_once(tags):
    text = render("".join(f"{tag} w{i} " for i, tag in enumerate(tags)))[1]
    assert sorted(word for word in text.split() if word[0] == "w") == sorted(
        f"w{i}" for i in range(len(tags))
    )


def test_handles_edge_case_and_duplicate_rows(spark):
    titled_page = (1, "<title> A &amp;\nB </title><title>no</title>body")
    rows = [titled_page, titled_page, (None, None), (2, ""), (3, "<p>line" * 50_000)]
    extracted_df = extract_text(
        with_colliding_columns(
            make_df(spark, "page_id long, html string", rows)
        ).selectExpr("*", "1 AS text")
    )
    multiline_text = "\n\n".join(["line"] * 50_000)
    expected = [(1, "A & B", "body")] * 2 + [
        (None, None, None),
        (2, None, ""),
        (3, None, multiline_text),
    ]
    assert collect_multiset(extracted_df, "page_id", "title", "text") == Counter(
        expected
    ) and colliding_columns_preserved(extracted_df)
    assert extract_text(make_df(spark, "html string", [])).isEmpty()
