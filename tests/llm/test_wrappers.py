"""Test that synthetic articles embedded in page templates are extracted unchanged."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridcrest.llm import corpus, dom, layout, queries, wrappers
from tests.llm import brute_force
from tests.llm.texts import make_corpus_df, generate_text, write_corpus
from tests.support import collect_dicts, sort_tuples, collect_tuples

LINKS = '<a href="/">Home</a> | <a href="/a">{teaser}</a> | <a href="/b">More</a>'
TEMPLATES = {
    "semantic": f"""<html><head><title>t</title><script>x="</p>"</script></head><body><header><h1>Site</h1></header>
        <nav>{LINKS}</nav><main><article><header><h1>{{title}}</h1><p>By {{teaser}}</p></header>{{body}}
        <div class="ad-slot">{{teaser}}</div><form><p>Sign up</p></form></article>
        <section id="comments"><article><p>{{chatter}}</p></article></section></main><aside>{{teaser}}</aside>""",
    "named": f"""<div class="page has-sidebar"><div id="topMenu">{LINKS}</div>
        <div class="post-header"><h1>{{title}}</h1></div><div class="entry">{{body}}</div>
        <div class="sidebar"><p>{{chatter}}</p></div></div>""",
    "obscure": f"""<div class="qa">{LINKS}</div><div class="qb"><p>{generate_text("terms", 300)}</p><p>Thank you</p></div>
        <div class="qc"><h1>{{title}}</h1><p>Read us daily</p>{{body}}<p>Tell your friends</p><div>{LINKS}</div></div>
        <div class="qd"><p>{{teaser}}</p><p>Elsewhere</p></div>""",
    "table": f"""<table><tr><td class="l">{LINKS}<td class="m"><h1>{{title}}</h1>{{body}}<td class="r">{{teaser}}
        <tr><td>All ours</table>""",
}


def make_page(template_name, page_number, n_paragraphs):
    blocks = [
        generate_text(f"{template_name} {page_number} {line}", 25 if line else 4)
        + " & co"
        for line in range(n_paragraphs + 1)
    ]
    title, *paragraphs = (
        html.escape(block).replace(" ", "\n <b>", 1) + "</b>" for block in blocks
    )
    body = "".join(
        f"<p>{paragraph}" + "</p>" * (page_number % 2) for paragraph in paragraphs
    )
    markup = TEMPLATES[template_name].format(
        title=title,
        body=body,
        teaser=generate_text(page_number, 6),
        chatter=generate_text(page_number, 900),
    )
    return (
        f"https://{template_name}.example.org/{page_number}",
        markup,
        "\n".join(blocks),
    )


def assert_extracted(spark, data_dir, rows):
    actual = collect_dicts(
        queries.page_texts(
            spark, write_corpus(data_dir, pages=[row[:3] for row in rows])
        )
    )
    expected = sort_tuples(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert collect_tuples(actual, "page_id", "url", "text", "n_chars") == expected
    return actual


def test_learns_templates_with_or_without_semantic_names(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus, "HOT_ROWS", 5)
    pages = [
        make_page(template_name, page_number, 1 + page_number * 2)
        for template_name in TEMPLATES
        for page_number in range(9)
    ]
    assert_extracted(
        spark, tmp_path, [(page_id, *row) for page_id, row in enumerate(pages)]
    )


def test_votes_override_boilerplate_name_and_tag_heuristics(spark, tmp_path):
    templates_by_host = {
        "form": "<form><div class=a>{}</div><div class=b><p>Imprint<p>Contact</div></form>",
        "wrap": "<div class=content-sidebar-wrap><div class=a>{}</div><div class=sidebar><p>{chatter}<p>x</div></div>",
        "open": '<article class="post comments-open">{}</article>',
        "icon": "<svg><title/></svg><article>{}</article>",
        "aside": f"<div class=terms><p>{generate_text('terms', 200)}<p>Thank you</div><aside>{{}}</aside>",
    }
    rows = []
    for host, template in templates_by_host.items():
        for page_id in range(8):
            title, *lines = [
                generate_text(f"{host} {page_id} {line}", 20) for line in range(4)
            ]
            markup = template.format(
                f"<h2>{title}</h2><p>{'<p>'.join(lines)}",
                chatter=generate_text(page_id, 200),
            )
            rows.append(
                (page_id, f"//{host}.example.org", markup, "\n".join([title, *lines]))
            )
    assert {row["found_by"] for row in assert_extracted(spark, tmp_path, rows)} == {
        "wrapper"
    }


def make_random_site(seed):
    """Return nine pages keyed by markup. Each line of each non-semantic div is the same on all, most or no pages."""
    rng = random.Random(seed)
    div_specs = [
        [
            (rng.choice([0, 0.8, 1]), rng.randint(3, 40))
            for _ in range(rng.randint(2, 4))
        ]
        for _ in "wxyz"
    ]

    def generate_line(position, repeat_probability, n_words):
        return generate_text(
            position if rng.random() < repeat_probability else rng.random(), n_words
        )

    pages = [
        [
            [
                generate_line(f"{div_index} {line_index}", *line_spec)
                for line_index, line_spec in enumerate(div_spec)
            ]
            for div_index, div_spec in enumerate(div_specs)
        ]
        for _ in range(9)
    ]
    format_div = "<div class={}><p>{}</div>".format
    return {
        "".join(map(format_div, "wxyz", map("<p>".join, divs))): divs for divs in pages
    }


def test_wrapper_induction_matches_brute_force_line_counts(spark):
    sites = {
        f"site{site_number}.example.org": make_random_site(site_number)
        for site_number in range(40)
    }
    rows = [
        (0, f"//{host}", markup) for host, pages in sites.items() for markup in pages
    ]
    wrapper_rows = collect_dicts(
        wrappers.induce_wrappers(make_corpus_df(spark, rows, "pages"))
    )
    assert (
        len(wrapper_rows) == len(sites)
        and len({row["slot"] for row in wrapper_rows}) > 4
    )
    for row in wrapper_rows:
        pages = sites[row["host"]]
        divs_by_layout = {
            layout.serialize_layout(layout.read_layout(markup))[0]: divs
            for markup, divs in pages.items()
        }
        assert (row["slot"], row["template"]) == brute_force.induce_wrapper(
            pages.values(), divs_by_layout[row["seed"]]
        )


def test_fallback_keeps_article_sections_and_lead_and_drops_ads(spark, tmp_path):
    markup = """<article><header><h1>Title</h1><p>By A. Writer</p><p>The lead is a sentence.</p></header>
        <h2 id=search>Search</h2><p>One<span class=advert>Buy</span> two<ins class=adsbygoogle>Buy</ins>
        <section id=related-work><p>Three</section><section id=navigation><p>Four</section>
        <div id=binary-search><p>Five</div><div id=share-box>Share</div><section id=comments><p>First!</section>"""
    text = "Title\nThe lead is a sentence.\nSearch\nOne two\nThree\nFour\nFive"
    [actual] = assert_extracted(
        spark, tmp_path, [(1, "//lone.example.org", markup, text)]
    )
    assert actual["found_by"] == "fallback"


def test_extracts_single_duplicate_edge_case_and_very_long_pages(spark, tmp_path):
    _, markup, text = make_page("semantic", 1, 5)
    rows = [
        (1, None, markup, text),
        (2, "not a url", *make_page("named", 2, 3)[1:]),
        (None, "https://lone.example.org", markup, text),
        *[(3, "https://copies.example.org/", markup, text)] * 4,
        *(
            (
                4,
                "//edits.example.org",
                *(part.replace(" co", f" v{n}", 1) for part in (markup, text)),
            )
            for n in range(5)
        ),
        (5, "https://copies.example.org/null", None, ""),
        (
            6,
            "https://copies.example.org/other",
            "<div class=z><p>one<p>two",
            "one\ntwo",
        ),
        (7, None, "", ""),
        (7, None, f"<nav>{'<a href=x>a long menu</a>' * 40}</nav><p>Tiny.", "Tiny."),
        (8, "https://deep.example.org", "<div>" * 5000 + "deep", "deep"),
        *((9, *make_page("table", page_number, 4000)) for page_number in range(2)),
    ]
    assert_extracted(spark, tmp_path, rows)


def test_wrapper_is_not_applied_to_other_layouts_on_same_host(spark, tmp_path):
    pages = [(f"<p>{generate_text(n, 400)}", generate_text(n, 400)) for n in range(6)]
    pages += [
        (
            f"<div class=a>teaser {n}</div><div class=b><p>first {n}<p>and on",
            f"first {n}\nand on",
        )
        for n in "xy"
    ]
    assert_extracted(
        spark,
        tmp_path,
        [(page_id, "//mixed.example.org", *row) for page_id, row in enumerate(pages)],
    )


def test_middle_of_long_sibling_sequence_can_be_slot_or_template(spark, tmp_path):
    rows = []
    for page_id in range(8):
        lines = [generate_text(f"{page_id} {line}", 20) for line in range(12)]
        divs = [f"<p>Box {div_index}<p>Always here" for div_index in range(9)]
        divs[1], divs[4] = (
            f"<p>{generate_text(page_id, 8)}<p>Read on",
            "<p>" + "<p>".join(lines),
        )
        body_with_boilerplate = "<p>".join(
            [*lines[:6], "Story continues below", *lines[6:]]
        )
        rows.append(
            (
                page_id,
                "//boxes.example.org",
                "".join(f"<div>{div}</div>" for div in divs),
                "\n".join(lines),
            )
        )
        rows.append(
            (
                page_id,
                "//lines.example.org",
                f"<div><p>{body_with_boilerplate}</div>",
                "\n".join(lines),
            )
        )
    assert_extracted(spark, tmp_path, rows)


def make_boilerplate_page(class_names, page_id):
    """Build a page with one div per class name: a short article in the last, and long boilerplate in the others."""
    lines = [generate_text(f"{class_names} {page_id} {line}", 25) for line in range(3)]
    boilerplate = "".join(
        f"<div class={name}><p>{generate_text(name, 200)}<p>Thank you</div>"
        for name in class_names[:-1]
    )
    article = (
        f"<div class={class_names[-1]}><p>{'<p>'.join(lines)}<p>Tell your friends</div>"
    )
    return page_id, "//layouts.example.org", boilerplate + article, "\n".join(lines)


def test_induces_one_wrapper_per_host_layout(spark, tmp_path):
    rows = [
        make_boilerplate_page(class_names, page_id)
        for class_names in ("ab", "cd", "efgh", "efgi")
        for page_id in range(6)
    ]
    unique_layout_rows = [
        make_boilerplate_page(f"{extra_class}jkl", 0) for extra_class in "mnopqr"
    ]
    # Two pages are enough to find the content slot, but not to classify a line inside it as template text.
    two_page_rows = [
        (*row, f"{text}\nTell your friends")
        for *row, text in (
            make_boilerplate_page("st", 0),
            make_boilerplate_page("st", 1),
        )
    ]
    assert_extracted(spark, tmp_path, [*rows, *unique_layout_rows, *two_page_rows])


def test_unseen_pages_use_wrapper_of_closest_layout(spark):
    training_rows = [
        make_boilerplate_page(class_names, page_id)[:3]
        for class_names in ("ab", "cd")
        for page_id in range(6)
    ]
    unseen_rows = [make_boilerplate_page("xab", 6), make_boilerplate_page("xcd", 7)]
    wrappers_df = wrappers.induce_wrappers(
        make_corpus_df(spark, training_rows, "pages")
    )
    actual_df = wrappers.extract_text(
        make_corpus_df(spark, [row[:3] for row in unseen_rows], "pages"), wrappers_df
    )
    assert collect_tuples(actual_df, "page_id", "text") == [
        (row[0], row[3]) for row in unseen_rows
    ]


def test_removes_boilerplate_at_any_nesting_depth(spark, tmp_path):
    rows = []
    for page_id in range(3):
        _, markup, text = make_page("semantic", page_id, 3)
        markup = markup.replace("<form>", "<div hidden>Unseen</div><form>")
        rows += [
            (page_id, f"//{depth}.example.org", "<div>" * depth + markup, text)
            for depth in (98, 3000)
        ]
    assert_extracted(spark, tmp_path, rows)


def test_deeply_nested_end_tag_closes_only_its_own_element():
    markup = f"<div class=sidebar>{'<div>' * 150}deep{'</div>' * 150}still aside</div><p>Story"
    assert [block.text for block in layout.read_layout(markup).content()] == ["Story"]


def test_page_texts_match_reference_on_sample_data(spark, sample_dir, table):
    def extract_article_text(markup):
        inner_html = "".join(
            re.findall("<article>(.*)</article>", markup or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = sort_tuples(
        (row["page_id"], extract_article_text(row["html"])) for row in table("pages")
    )
    assert (
        collect_tuples(queries.page_texts(spark, sample_dir), "page_id", "text")
        == expected
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<P title='a>b'>un<I>broken</I>&nbsp;&#233;&lt;p&gt; 1 < 2",
            "unbroken é<p> 1 < 2",
        ),
        ("a<!-- <p>x --> b<SCRIPT>'<p>'</SCRIPT ><style>p{}", "a b"),
        pytest.param(f"&#{'9' * 5000};", "\ufffd", id="overlong reference"),
        pytest.param(f"&#{'0' * 5000}65;", "A", id="padded reference"),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div>d<br>e", "a\nb\nc\nd\ne"),
        (
            "<p>a<button>x</button><svg/><span hidden><span>y</span>z</span> b<p cut",
            "a b",
        ),
    ],
)
def test_extracts_visible_text_from_malformed_html(markup, text):
    assert dom.extract_visible_text(markup) == text


def test_tree_alignment_preserves_order_and_prefers_equal_text():
    left_tree, right_tree = map(
        layout.read_layout,
        ["<h2>a</h2><p>x<p>same<p>y<h3>b</h3>", "<h3>c</h3><p>same<h2>d</h2>"],
    )
    weight, pairs = layout.align_trees(left_tree, right_tree)
    assert weight == 4 and [(left.text, right.text) for left, right in pairs] == [
        ("", ""),
        ("same", "same"),
    ]


@given(
    *[
        st.lists(
            st.sampled_from(
                ["<div>", "</div>", "<h2>a</h2>", *(f"<p>{x}</p>" for x in "abcdef")]
            )
        )
    ]
    * 2
)
def test_tree_alignment_finds_maximum_weight_matching(first, second):
    def compute_max_weight(left, right):
        if not (left.children and right.children):
            return 3 if left.text == right.text != "" else 1
        row = [0] * (len(right.children) + 1)
        for left_child in left.children:
            prev_row, row = row, [0]
            for i, right_child in enumerate(right.children):
                row.append(
                    max(
                        row[i],
                        prev_row[i + 1],
                        prev_row[i]
                        + (left_child.label == right_child.label)
                        * compute_max_weight(left_child, right_child),
                    )
                )
        return row[-1] + 1

    first, second = (layout.read_layout("".join(tags)) for tags in (first, second))
    weight, pairs = layout.align_trees(first, second)
    assert (
        weight
        == compute_max_weight(first, second)
        == sum(3 if left.text == right.text != "" else 1 for left, right in pairs)
    )
