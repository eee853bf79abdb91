import random
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hedgerow.llm import jobs
from hedgerow.llm.html_text import extract_text, render
from tests.llm import samples

PAGES = {
    # Block elements and whitespace.
    "<h1>Title</h1>loose  \n text<div>a<b>b</b> <i> c</i></div><p>end": "Title\n\nloose text\nab c\n\nend",
    "a<br>b<br><br>c</br>d<hr>e": "a\nb\n\nc\nd\n\ne",
    "<div>a<br></div><div>b</div>": "a\nb",
    "x<pre>\n  one\n\n    <b>two</b></pre>y": "x\n\n  one\n\n    two\n\ny",
    "<span style='display:block'>a</span><div style='display: inline'>b</div>c": "a\nbc",
    "1 < 2 &amp; &lt;b&gt; &copy &#x1F600;&nbsp;!": "1 < 2 & <b> © 😀\xa0!",
    "<a title='a > b' href=x>link</a><!-- <p>no</p> --><?php no ?><img alt=no>": "link",
    "<blockquote><p>a<p>b</blockquote><dl><dt>term<dd>meaning<dt>next</dl>": "  a\n\n  b\n\nterm\n  meaning\nnext",
    # Implied and misplaced tags.
    "<head><title>no</title><meta charset=utf-8><p>one<p>two</html>three": "one\n\ntwothree",
    "<p hidden>no<div>yes</div>": "yes",
    "a</p>b</div></td>c": "a\n\nbc",
    "<h1 hidden>no</h2>yes": "yes",
    "<b hidden><p>no</b></p>yes": "yes",
    "<select><option>a<option hidden>no<option>b</select>": "a\nb",
    "<svg><title/><text>yes</text></svg>": "yes",
    "yes<a href='cut off": "yes",
    # Visibility.
    "<script>var t='</p>no';</SCRIPT><style>p{}</style><template><p>no</template><noscript>no</noscript>yes": "yes",
    "<p style='visibility:hidden'>no <b style='VISIBILITY: visible'>yes</b></p><p aria-hidden=true>too": "yes\n\ntoo",
    "<p class='x ad'>no<p id=n>no<p class=m>yes<style>.ad,p#n{display:none}@media print{.m{display:none}}": "yes",
    "<style>p{display:none}</style><p style='display:block'>yes<p>no": "yes",
    "<details><summary>yes</summary>no</details><details open>too</details><dialog>no</dialog>": "yes\ntoo",
    # CSS cascade.
    "<style>.tab.active{display:block}.tab{display:none}</style><p class='tab active'>yes<p class=tab>no": "yes",
    "<style>.hide{display:none}.show{display:block}</style><p class='show hide'>yes": "yes",
    "<style>.menu .sub{display:none}</style><div class=menu><b><p class=sub>no</div><p class=sub>yes": "yes",
    "<style media='screen, print' id=blueprint>b{display:none}</style><style media=print>i{display:none}</style>"
    "<b>no</b><i>yes": "yes",
    "<style>@media (max-width:600px){i{display:none}}@media screen and (min-width:40em){b{display:none}}</style>"
    "<b>no</b><i>yes": "yes",
    "<style>p{display:none!important}</style><p style='display:block'>no</p>yes": "yes",
    "<html class=js><style>.js > body p:not([lang='en']){display:none}</style><p lang=en>yes<p>no": "yes",
    "<style>b,i{display:none}b:first-child,i:hover{display:inline}u:empty{display:none}</style>"
    "<b>ye</b><u>s<i>no": "yes",
    # Lists.
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li><li hidden>no</ul>f": "- a\n- b\n  9. c\n     d\n  10. e\n\nf",
    "<ol reversed><li>a<li value=7>b<li>c</ol>": "3. a\n7. b\n6. c",
    "<ul><li><ul><li>a<li>b</ul></ul>": "- - a\n  - b",
    # Tables.
    "<table><caption>Fruit<tr><th>Name<th>Price<tr><td>Damson<td align=right>3</table>": (
        "Fruit\nName    Price\nDamson      3"
    ),
    "<table><td rowspan=2>a<td colspan=2>a wide cell<td>z<tr><td>b<td>c<td>d</table>": (
        "a  a wide cell  z\n   b  c         d"
    ),
    "<table><td>one<br>two<td>x<tr><td>日本語<td>y</table>": "one     x\ntwo\n日本語  y",
    "<table><tfoot><td>foot<tbody><tr hidden><td>no<tr><td>body</td>stray</table>": "stray\n\nbody\nfoot",
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": "a  b   c  f\n   dd  e",
    "<table><td>" * 9 + "a<td>b<tr><td>c<td>d": "a  b\nc  d",
    f"<table><td>{'x' * 70}<td>a<tr><td>y<td>b": f"{'x' * 70}  a\n{'y':70}  b",
    f"<table><td>{'x' * 40} {'y' * 30}<td>a<tr><td>z<td>b": f"{'x' * 40}  a\n{'y' * 30}\n{'z':40}  b",
}


@pytest.mark.parametrize("page", PAGES)
def test_renders_page_as_text(page):
    assert render(page) == PAGES[page]


def random_tree(rng, depth):
    names = [
        rng.choice(["div", "section"]),
        *rng.sample([".a", ".b", ".c", "#x"], rng.randrange(4)),
    ]
    return (
        names,
        f"w{rng.getrandbits(40)}",
        [random_tree(rng, depth - 1) for _ in range(depth and 2)],
    )


def render_html(names, word, children):
    classes, id_attribute = " ".join(
        name[1:] for name in names if name[0] == "."
    ), " id=x" * ("#x" in names)
    return f"<{names[0]} class='{classes}'{id_attribute}> {word} {''.join(render_html(*c) for c in children)}</{names[0]}>"


def selector_matches(selector, path):
    """Return whether a selector (alternating compound selectors and combinators) matches the last element of a path."""
    if not path or not set(selector[-1]) <= set(path[-1]):
        return False
    parent_length = len(path) - 1
    lengths = (
        [parent_length] if selector[-2:-1] == [" > "] else range(parent_length + 1)
    )
    return len(selector) == 1 or any(
        selector_matches(selector[:-2], path[:length]) for length in lengths
    )


def visible_words(node, rules, path=(), visibility="visible"):
    def cascade_priority(rule):
        kinds = [
            name[0] if name[0] in "#." else ""
            for compound in rule[0][::2]
            for name in compound
        ]
        return rule[3], [kinds.count(kind) for kind in ("#", ".", "")]

    path = (*path, node[0])
    style = {
        name: value
        for selector, name, value, _ in sorted(rules, key=cascade_priority)
        if selector_matches(selector, path)
    }
    if style.get("display") != "none":
        visibility = style.get("visibility", visibility)
        yield from [node[1]] * (visibility == "visible")
        for child in node[2]:
            yield from visible_words(child, rules, path, visibility)


def test_random_css_rules_on_random_trees_match_recursive_reference():
    declarations = [
        ("display", "none"),
        ("display", "block"),
        ("visibility", "hidden"),
        ("visibility", "visible"),
    ]
    for rng in map(random.Random, range(1000)):
        tree, rules = random_tree(rng, 4), []
        for _ in range(8):
            compounds = [random_tree(rng, 0)[0][-2:] for _ in range(rng.randint(1, 3))]
            selector = [
                part
                for compound in compounds
                for part in (rng.choice([" ", " > "]), compound)
            ][1:]
            rules.append(
                (
                    selector,
                    *rng.choice(declarations),
                    rng.choice(["", "", "", "!important"]),
                )
            )
        stylesheet = "".join(
            "{}{{{}:{}{}}}".format("".join(map("".join, rule[0])), *rule[1:])
            for rule in rules
        )
        assert render(
            f"<style>{stylesheet}</style>{render_html(*tree)}"
        ).split() == list(visible_words(tree, rules))


TAGS = "a b br button caption dd div h1 li ol option p pre select svg table tbody td tfoot th tr ul".split()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [f"<{end}{tag}>" for tag in TAGS for end in ("", "/")] + ["§"] * 15
        ),
        max_size=40,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_visible_text(parts):
    assert render("".join(parts)).count("§") == parts.count("§")


@pytest.mark.parametrize(
    "part",
    [
        "<div>§",
        "<ul><li>§",
        "<table><td>§",
        "<b><p>§",
        "§</i></p>",
        "§<td colspan=999 rowspan=0>",
        "<tr><td>§",
    ],
)
def test_pathological_pages_take_linear_time_and_space(part):
    start = time.process_time()
    text = render("<table>" + part * 20_000)
    assert (
        text.count("§") == 20_000
        and len(text) < 2_000_000
        and time.process_time() - start < 10
    )


def test_job_strips_markup_from_every_page(spark, data):
    texts = [row.text for row in jobs.extract_page_text(spark, data.folder).collect()]
    assert len(texts) == len(data.rows("pages"))
    assert not any(
        markup in text
        for text in filter(None, texts)
        for markup in ("<p>", "</", "track(", "margin:")
    )


def test_handles_edge_case_rows(spark):
    rows = extract_text(
        samples.edge_case_documents(spark).selectExpr("*", "'<p>' || text AS html")
    ).collect()
    expected = [
        (i, text and text.strip(" \t\n\f\r")) for i, text in samples.EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert samples.preserves_extra_columns(rows)
