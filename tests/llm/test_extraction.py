"""Tests for main-text extraction on synthetic HTML pages with various layouts."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macrotide.llm.extraction import (
    ExtractionModel,
    find_max_subarray,
    extract_text,
    extract_main_text,
    train_extraction_model,
)
from macrotide.llm.queries import main_texts, read_table
from tests.llm.corpus import generate_text
from tests.support import rows

PAGES_SCHEMA = "page_id long, url string, html string"
WEIGHTS = ExtractionModel().weights()
LINKS = "".join(f'<li><a href="/{i}">{generate_text(i, 2)}</a></li>' for i in range(6))

LAYOUTS = {
    "landmarks": """<header><h1>Site</h1></header><nav><ul>{links}</ul></nav>
        <main><article><header><h1>{title}</h1></header>
        <p>{one}</p><aside>{noise}</aside><p>{two}</p><footer>{noise}</footer></article>
        <section id="comments"><article><p>{comment}</p></article></section></main><footer>{noise}</footer>""",
    "class names": """<body class="has-sidebar"><div id="cookieNotice">{noise}</div><div class="content-sidebar-wrap">
        <div class="post category-social"><h1>{title}</h1><div class="share-bar"><ul>{links}</ul></div><p>{one}
        <div class="ad slot">{noise}</div><p>{two}</div><div class="post-comments"><p>{noise}</p></div></div>""",
    "no hints": """<div class="a1">{noise}</div><div class="a2"><ul>{links}</ul></div><div class="a3"><h1>{title}</h1>
        <div class="a4"><p>{one}</p><p>{two}</p></div></div><div class="a5"><h3>Talk</h3>
        <div class="a6"><b>Ann</b><p>{noise}</p></div><div class="a6"><b>Bo</b><p>{noise}</p></div></div>""",
    "boxes as paragraphs": """<div><ul>{links}</ul></div><div id="x"><h1>{title}</h1><div class="t">{one}</div>
        <div class="t">{two}</div></div><div><ul>{links}</ul>{noise}</div>""",
    "table in a form": """<form><table><tr><td width=1><ul>{links}</ul><td><h1>{title}</h1>{one}<br><br>{two}
        <tr><td colspan=2><small>{noise}</small></table></form>""",
}


def make_page(layout, seed):
    parts = {
        name: generate_text((seed, name), size)
        for name, size in (("title", 6), ("one", 70), ("two", 30), ("noise", 15))
    }
    source = LAYOUTS[layout].format(
        links=LINKS, comment=generate_text(seed, 400), **parts
    )
    return source, "\n".join(parts[name] for name in ("title", "one", "two"))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, stop = find_max_subarray(scores)
    assert sum(scores[start:stop]) == max(
        sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    source, article = make_page(layout, 1)
    assert extract_main_text(source, WEIGHTS) == article


@pytest.mark.parametrize(
    "layout",
    [
        "<form><article><h2>{title}</h2><p>{one}</p><p>{two}</p></article></form>",
        '<div class="content-sidebar-wrap"><article><h2>{title}</h2><p>{one}</p><p>{two}</p></article></div>',
        '<div class="content-sidebar-wrap"><div><h2>{title}</h2><p>{one}</p><p>{two}</p></div></div>',
        '<div class="layout right-sidebar"><article><h1>{title}</h1><p>{one}<p>{two}</article></div><div><p>{comment}',
        '<div class="right-sidebar"><h1>{title}</h1><p>{one}<p>{two}</div><div id="comments"><div><p>{comment}',
        '<main><h1>{title}</h1><article class="post topic-social-media"><p>{one}</p><p>{two}</p></article></main>',
        '<article><section id="binary-search"><h1>{title}</h1></section><section id="related-work"><p>{one}</section>'
        '<div id="social-history"><p>{two}</div><section id="related"><h2>More</h2><ul>{links}</ul></section>',
        "<article><h1>{title}</h1><p>{one}<p>{two}</article><h2>Responses</h2><article><p>{comment}</p></article>",
        '<article><h1>{title}</h1><p>{one}<nav>{links}{links}{links}</nav><p>{two}<div class="comment"><p>{comment}',
    ],
)
def test_extracts_article_despite_boilerplate_hints_and_long_comments(layout):
    parts = {
        name: generate_text(name, size)
        for name, size in (("title", 5), ("one", 40), ("two", 20))
    }
    source = layout.format(links=LINKS, comment=generate_text("comment", 2000), **parts)
    assert extract_main_text(source, WEIGHTS) == "\n".join(parts.values())


def test_gold_labels_can_override_boilerplate_hint(frame):
    def make_page_with_aside(seed):
        body_text = generate_text(seed, 40)
        aside_text = generate_text((seed, "box"), 30)
        return (
            f"<article><p>{body_text}</p><aside><p>{aside_text}</p></aside></article>",
            f"{body_text}\n{aside_text}",
        )

    labelled_df = frame(
        f"{PAGES_SCHEMA}, gold string",
        [(seed, f"u{seed}", *make_page_with_aside(seed)) for seed in range(30)],
    )
    source, article = make_page_with_aside("held out")
    weights = train_extraction_model(labelled_df, gold="gold").weights()
    assert (
        extract_main_text(source, WEIGHTS)
        != article
        == extract_main_text(source, weights)
    )


@pytest.mark.parametrize(
    "source, expected",
    [
        ("plain &amp; simple", "plain & simple"),
        (
            "<article><p> a\n b&nbsp;&#99;&#x64; <b>e</b><i>f</i> <a href=x>g</a>.",
            "a b cd ef g.",
        ),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'1' * 5000};",
            "A \N{REPLACEMENT CHARACTER}",
            id="endless references",
        ),
        (
            '<article><p>see <a class="related-link" href="/r">the report</a> today',
            "see the report today",
        ),
        ("<article><p>1 < 2<p>&lt;p&gt;", "1 < 2\n<p>"),
        (
            "<ARTICLE><P title='a>b'>one<!-- <p>no</p> --><SCRIPT>x='</p>'</SCRIPT><style>p{}</style> two",
            "one two",
        ),
        ("<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"),
        ("<article>a<p hidden>no<p>b<button>no</button>", "a\nb"),
        ("<title>no</title><article><p>cut off <a href='x", "cut off"),
        ("<article><p>a<svg><path d='x'/></svg>b</div></span>c", "abc"),
        (f"<nav>{LINKS}</nav><footer>all rights reserved</footer>", ""),
    ],
)
def test_parses_markup_edge_cases(source, expected):
    assert extract_main_text(source, WEIGHTS) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > <p> </p> <article> <nav> </html> <li> <a ='\" <!-- &# x \n".split(
                " "
            )
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_main_text("".join(fragments), WEIGHTS)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>word ", "<b>x</i>", "<a b='", '<a b="x>', "<!--", "<script ", "<p><b>x"],
)
def test_parses_pathological_pages_in_linear_time(unit):
    start_time = time.process_time()
    extract_main_text(unit * 30_000, WEIGHTS)
    assert time.process_time() - start_time < 5


def test_training_on_labelled_pages_updates_weights(frame):
    def make_link_list_page(seed):
        lines = [
            generate_text(seed, 30),
            *(generate_text((seed, i), 2) for i in range(8)),
        ]
        items = "".join(f'<li><a href="/">{line}</a></li>' for line in lines[1:])
        return f"<div><p>{lines[0]}</p><ul>{items}</ul></div>", "\n".join(lines)

    labelled_df = frame(
        f"{PAGES_SCHEMA}, gold string",
        [(seed, f"u{seed}", *make_link_list_page(seed)) for seed in range(60)],
    )
    weights = train_extraction_model(labelled_df, gold="gold").weights()
    source, article = make_link_list_page("held out")
    assert (
        extract_main_text(source, WEIGHTS)
        != article
        == extract_main_text(source, weights)
    )
    assert all(
        (weight < 0) == kind.startswith("<") for (_, kind), weight in weights.items()
    )


def test_handles_null_duplicate_and_long_pages(frame, carries_extra_columns):
    long_text = "\n".join(generate_text(seed, 40) for seed in range(3000))
    input_rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, None, f"<article><p>{long_text.replace('\n', '<p>')}"),
    ]
    pages = frame(PAGES_SCHEMA, input_rows)
    extracted_df = extract_text(pages, train_extraction_model(pages))
    assert rows(extracted_df, "page_id", "text") == [
        (None, ""),
        (1, ""),
        (1, ""),
        (2, long_text),
    ]
    assert (
        rows(
            extract_text(
                frame(PAGES_SCHEMA), train_extraction_model(frame(PAGES_SCHEMA))
            )
        )
        == []
    )
    assert carries_extra_columns(
        pages, lambda df: extract_text(df, train_extraction_model(df))
    )


def test_query_extracts_sample_articles_and_weights_generalize(spark, corpus_dir):
    def get_article_text(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = re.split(r"</?(?:p|h1|br)>", inner_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_table(spark, corpus_dir, "pages")
    expected = [
        (page_id, url, get_article_text(source), len(get_article_text(source)))
        for page_id, url, source in rows(pages)
    ]
    assert rows(main_texts(spark, corpus_dir)) == expected
    weights = train_extraction_model(pages).weights()
    assert all(
        extract_main_text(source, weights) == text
        for source, text in (make_page(layout, 2) for layout in LAYOUTS)
    )
