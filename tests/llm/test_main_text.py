"""Tests for HTML block parsing, the suffix array and per-host boilerplate removal. All pages are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm import main_text, queries
from tallywatch.llm.html_blocks import parse_html_blocks
from tallywatch.llm.main_text import extract_main_text
from tallywatch.llm.suffix_array import count_owners_per_run, build_suffix_array
from tests.comparing import collect_tuples
from tests.llm.corpus import generate_prose

PAGE_SCHEMA = "page_id long, url string, html string"
TOKENS = st.lists(st.integers(0, 2), max_size=60)


def make_site_pages(bodies, host="a.example"):
    return [
        (page_id, f"https://{host}/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]


def texts(table, pages, **options):
    return [
        text
        for _, text in collect_tuples(
            extract_main_text(table(pages, PAGE_SCHEMA), **options), "page_id", "text"
        )
    ]


@settings(deadline=None)
@given(TOKENS)
def test_suffix_array_sorts_all_suffixes(tokens):
    assert build_suffix_array(np.array(tokens, np.int64)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


@settings(deadline=None)
@given(TOKENS, st.integers(1, 4))
def test_runs_are_counted_once_per_owner(tokens, length):
    tokens = [*tokens, -1]
    runs = [tokens[i : i + length] for i in range(len(tokens))]
    expected = [
        len({i // 10 for i, other in enumerate(runs) if other == run}) for run in runs
    ]
    assert (
        count_owners_per_run(
            np.array(tokens), np.arange(len(tokens)) // 10, length
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            "<p> a\n <b>b</b>c&nbsp;&amp;lt; &#233;<br>d<P>e</i></p>f",
            ["a bc &lt; é", "d", "e", "f"],
        ),
        (
            '<title>t</title><script>"</p>"</SCRIPT><style>p{}</style><!-- <p>x --><a title="a>b">1 < 2</a>',
            ["1 < 2"],
        ),
        (
            "<ul><li hidden>a<li>b<button>c</button></ul><svg/><p style='display: none'>d<p>e",
            ["b", "e"],
        ),
        ("a<script>never closed", ["a"]),
        pytest.param(f"a&#{'1' * 5000};b", ["a\ufffdb"], id="no character"),
        pytest.param(
            "<div>" * 20_000 + "deep" + "<a x='" * 20_000,
            ["deep"],
            id="deep and unclosed",
        ),
    ],
)
def test_blocks_contain_only_visible_text(source, expected):
    assert [block.text for block in parse_html_blocks(source)] == expected


@pytest.mark.parametrize(
    "options",
    [{}, {"group_bytes": 100_000}, {"group_bytes": 100_000, "max_broadcast_hosts": 0}],
)
def test_removes_repeated_boilerplate_without_semantic_markup(table, options):
    def make_page(page_id):
        header = f"<div>{generate_prose('top', 12)}</div><div><div>{generate_prose(f'advert {page_id % 4}', 10)}</div></div>"
        return f"{header}<p>{'<p>'.join(articles[page_id])}<p>{generate_prose('bottom', 15)}"

    articles = [
        [generate_prose(page_id, 60), generate_prose(f"quote {page_id // 2}", 20)]
        for page_id in range(120)
    ]
    assert texts(table, make_site_pages(map(make_page, range(120))), **options) == [
        "\n".join(article) for article in articles
    ]


def test_removes_article_text_only_if_shared_by_most_pages_of_same_host(table):
    def make_page(page_id):
        return f"<article><p>{generate_prose(page_id, 60)}<p>{generate_prose('plea', 10)}</article>"

    pages = [
        *make_site_pages(map(make_page, range(6))),
        (6, "http://b.example/", make_page(6)),
    ]
    assert texts(table, pages) == [
        *(generate_prose(page_id, 60) for page_id in range(6)),
        f"{generate_prose(6, 60)}\n{generate_prose('plea', 10)}",
    ]


@pytest.mark.parametrize("footer", ["", "<footer>Visitor {}</footer>"])
def test_duplicate_pages_do_not_affect_boilerplate_detection(table, footer):
    articles = [
        [generate_prose(page_id, 60), generate_prose(f"quote {page_id // 2}", 20)]
        for page_id in range(6)
    ]
    articles += articles[:1] * 2000
    bodies = [
        f"<article><p>{'<p>'.join(article)}<p>{generate_prose('plea', 10)}</article>"
        for article in articles
    ]
    pages = make_site_pages(
        body + footer.format(page_id) for page_id, body in enumerate(bodies)
    )
    assert texts(table, pages) == ["\n".join(article) for article in articles]


def test_split_host_matches_unsplit_host(table):
    def make_page(page_id):
        # Each shared teaser is on two pages. The plea just meets the boilerplate threshold; the quote is one page short.
        teaser = generate_prose(
            f"teaser {page_id // 2}" if page_id < 30 else f"own teaser {page_id}", 12
        )
        plea = generate_prose("plea", 10) if page_id < 24 else ""
        return f"<div>{teaser}</div><p>{'<p>'.join(articles[page_id])}<p>{plea}"

    articles = [
        [generate_prose(page_id, 60), *[generate_prose("quote", 10)] * (page_id < 23)]
        for page_id in range(39)
    ]
    pages_df = table(make_site_pages([*map(make_page, range(39)), None]), PAGE_SCHEMA)
    unsplit_rows, split_rows = (
        collect_tuples(extract_main_text(pages_df, group_bytes=size))
        for size in (1 << 20, 600)
    )
    assert [row[2] for row in unsplit_rows] == [*map("\n".join, articles), ""]
    assert split_rows == unsplit_rows


def test_split_host_with_simple_boilerplate_shuffles_less_than_text_size(table):
    def partition_by(arrow_table, column):
        return [
            arrow_table.filter(pc.field(column) == value)
            for value in arrow_table[column].unique()
        ]

    articles = [generate_prose(page_id, 400) for page_id in range(120)]
    pages_df = table(
        make_site_pages(
            f"<div>{generate_prose('top', 12)}</div><article>{article}</article>"
            for article in articles
        ),
        PAGE_SCHEMA,
    )
    parsed = main_text._parse_and_group_pages(
        pages_df, 100_000, main_text.MAX_BROADCAST_HOSTS
    )[0].toArrow()
    groups = partition_by(parsed, "cohort")
    counts = pa.concat_tables(
        main_text._count_runs(main_text.MIN_RUN_TOKENS, group) for group in groups
    )
    assert len(groups) > 1 and parsed.nbytes + counts.nbytes < sum(map(len, articles))
    assert not any(
        pc.any(main_text._check_needs_recount(bucket)["doubt"]).as_py()
        for bucket in partition_by(counts, "bucket")
    )


def test_singleton_runs_in_a_group_are_counted_when_they_affect_the_result(table):
    def make_page_with_plea(host, page_id):
        return f"<article><p>{generate_prose(f'{host} {page_id}', 60)}<p>{generate_prose('plea', 10) * (page_id < 11 + host % 2)}</article>"

    def make_page_with_teaser(page_id):
        # Each teaser quotes the article on one other page, which is rarely in the same group.
        article = f"<article><p>{generate_prose(page_id, 60)}<p>{generate_prose(f'lead {page_id}', 12)}</article>"
        return f"<div>{generate_prose(f'lead {(page_id + 1) % 20}', 12)}</div>{article}"

    bodies_by_host = [
        [make_page_with_plea(host, page_id) for page_id in range(20)]
        for host in range(12)
    ] + [map(make_page_with_teaser, range(20))]
    pages_df = table(
        [
            page
            for host, bodies in enumerate(bodies_by_host)
            for page in make_site_pages(bodies, f"h{host}.example")
        ],
        PAGE_SCHEMA,
    )
    unsplit_rows, split_rows = (
        collect_tuples(extract_main_text(pages_df, group_bytes=size))
        for size in (1 << 20, 2500)
    )
    assert sum(row[4] for row in unsplit_rows) == 6 * 12 + 20
    assert split_rows == unsplit_rows


def test_single_page_host_uses_markup_heuristics(table):
    semantic_html = (
        "<body class='sidebar-left'><header>Site</header><nav>Menu</nav><div id='cookieNotice'>Agree</div>"
        "<div class='has-sidebar'><article><header><h1>Title</h1>By someone</header><p>One <a href=x>two</a>.</p>"
        "<aside>Box</aside><div class='ad-slot'>Buy</div><form>Mail</form><p>Three.</p></article></div><div>Stray</div>"
        "<section id=comments><article>First!</article></section><footer>End</footer>"
    )
    plain_html = "<div><a href=a>Home</a> <a href=b>News</a></div><p>Only text."
    form_wrapped_html = "<form><article>Inside.</article>Outside</form>"
    pages = [
        (1, "http://a.example", semantic_html),
        (2, None, plain_html),
        (3, "", form_wrapped_html),
    ]
    assert texts(table, pages) == ["Title\nOne two.\nThree.", "Only text.", "Inside."]


def test_preserves_text_of_edge_case_and_duplicate_rows(cluttered):
    duplicate_text = generate_prose(1, 200)
    paragraphs = [generate_prose(seed, 100) for seed in range(2000)]
    rows = [(1, "http://a.example/1", duplicate_text)] * 30 + [
        (2, "http://a.example/2", f"{duplicate_text} More.")
    ]
    rows += [
        (3, "http://a.example/3", None),
        (None, None, ""),
        (None, None, duplicate_text),
        (4, "b.example", "<p>".join(paragraphs)),
    ]
    expected = [
        (page_id, url, (source or "").replace("<p>", "\n"))
        for page_id, url, source in rows
    ]
    assert Counter(
        collect_tuples(
            extract_main_text(cluttered(rows, PAGE_SCHEMA)), "page_id", "url", "text"
        )
    ) == Counter(expected)


def test_empty_input_returns_no_rows(table):
    assert texts(table, []) == []


def test_query_extracts_article_text_from_each_page(spark, data_dir):
    folder, expected = str(data_dir / "sf0.1"), []
    for page_id, url, source in collect_tuples(
        queries.read_table(spark, folder, "pages")
    ):
        parts = re.split(
            r"</?(?:h1|p|b|br)>",
            re.search("<article>(.*)</article>", source, re.DOTALL)[1],
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_tuples(
            queries.page_texts(spark, folder), "page_id", "url", "text", "n_chars"
        )
        == expected
    )
