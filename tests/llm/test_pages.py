"""Tests for main text extraction and URL filtering. All pages and URLs are synthetic."""

import fnmatch
import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repairlens.llm import queries
from repairlens.llm.main_text import find_common_lines, extract_main_text
from repairlens.llm.page_lines import extract_visible_lines
from repairlens.llm.url_filters import classify_urls, build_rule_index, build_rule_table
from repairlens.operators import joins
from repairlens.settings import overriding
from tests.llm.samples import generate_prose, with_conflicting_columns
from tests.support import (
    NO_COALESCE_CONFIG,
    collect_multiset,
    frame,
    get_physical_plan,
    collect_tuples,
)

RULES_SCHEMA = "kind string, rule string, verdict string"


def pages(spark, rows):
    df = frame(spark, rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df, "text", "host", "rule")


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<title>T</title><script>a='</p>'</script><style>p{}</style><!-- <p>c --><p>Kept",
            "Kept",
        ),
        ("<p>a&amp;b &lt;i&gt; &#233;&eacute;\n\t c", "a&b <i> éé c"),
        pytest.param(
            f"&#{'0' * 5_000}65;&#{'9' * 5_000};", "A\ufffd", id="endless references"
        ),
        ("<p>c<b>d</b>e<br>f</p>1 < 2", "cde f 1 < 2"),
        (
            "<nav>N</nav><p title='a>b' class=x>Kept<form>F</form><footer>F</footer>",
            "Kept",
        ),
        (
            "<p class='ad'>Buy<p>Kept<li class=promo>Buy<li>too<div hidden>H</div>",
            "Kept too",
        ),
        (
            "<p>Out</p><article><header><h1>Title</h1>By me</header><p>In</article>",
            "Title In",
        ),
        (
            "<article><p>In<section id='comments'><article>Nice</article></section></article>",
            "In",
        ),
        (
            "<div class='has-sidebar'><p>Kept <button>Share</button>whole</div>",
            "Kept whole",
        ),
        (
            "<div><a href=/>Home</a> <a href=/a>About</a></div><p>See <a href=/>this</a>",
            "See this",
        ),
        ("<form><main><p>Kept</main></form><p>unclosed <b", "Kept"),
    ],
)
def test_extracts_eligible_lines_from_markup(markup, text):
    assert (
        " ".join(line.text for line in extract_visible_lines(markup) if line.eligible)
        == text
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=20), st.lists(st.integers(0, 5), max_size=20)
)
def test_common_lines_form_longest_common_subsequence(left, right):
    lcs_lengths = [0] * (len(right) + 1)
    for left_line in left:
        previous = list(lcs_lengths)
        for i, right_line in enumerate(right):
            lcs_lengths[i + 1] = max(
                lcs_lengths[i], previous[i + 1], previous[i] + (left_line == right_line)
            )
    indices = sorted(find_common_lines(left, right))
    remaining = iter(right)
    assert len(indices) == lcs_lengths[-1] and all(
        left[i] in remaining for i in indices
    )


def test_page_diff_removes_unlabelled_boilerplate_per_section(spark):
    def make_page(page_id):
        host = f"site{page_id % 2}.test"
        section = ("news", "shop", "wiki")[page_id % 3]
        lines = [
            f"Welcome to {host}",
            f"Browse our {section}",
            generate_prose(page_id, 20),
            "Goodbye",
        ]
        markup = "".join(f"<div>{line}</div>" for line in lines)
        return page_id, f"http://{host}/{section}/{page_id}", markup

    with overriding(spark, NO_COALESCE_CONFIG):
        texts_df = extract_main_text(pages(spark, list(map(make_page, range(200)))))
    expected = [(page_id, generate_prose(page_id, 20), 3) for page_id in range(200)]
    assert (
        sorted(collect_tuples(texts_df.select("page_id", "text", "n_template_lines")))
        == expected
    )


def test_extraction_handles_edge_cases_mirrors_and_shared_paragraphs(spark):
    def make_article(unique_text):
        return f"<article><p>{unique_text}</p><p>A quoted line.</p><div>Tell a friend</div></article>"

    long_text = generate_prose("long", 60_000)
    cases = [
        (1, None, "<p>No address", "No address"),
        (2, "http://a.test/", None, ""),
        (None, "nonsense", "", ""),
        *[(3, "http://b.test/1", "<p>Same page", "Same page")] * 2,
        (4, "http://b.test/2", "<p>Same page", "Same page"),
        (5, "http://c.test/1", make_article("First."), "First. A quoted line."),
        (5, "http://c.test/1", make_article("Second."), "Second. A quoted line."),
        (
            6,
            "http://d.test/1",
            "<div>" * 5_000 + long_text.replace("\n", "<p>"),
            " ".join(long_text.split()),
        ),
    ]
    texts_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert collect_multiset(
        texts_df.select("page_id", "url", "html", "text")
    ) == Counter(cases)


def test_page_texts_query_returns_exact_article_text(spark, medium_dir):
    def extract_article(page):
        markup = page[page.index("<article>") : page.index("</article>")]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    rows = collect_tuples(queries.read_table(spark, medium_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in rows
    ]
    assert (
        sorted(row[:4] for row in collect_tuples(queries.page_texts(spark, medium_dir)))
        == expected
    )


def test_site_rules_use_longest_match_on_whole_domain_labels(spark):
    cases = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (
            "http://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        *[("x://net/\n", "net", "/\n", "net/", "block")] * 2,
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://planet/?to=http://a.net/", "planet", "/", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://É.org/x/org/fr/", "É.org", "/x/org/fr/", None, "allow"),
        ("http://a.org/Casino-1", "a.org", "/Casino-1", None, "block"),
        ("http://a.org/alphabets#casino", "a.org", "/alphabets", None, "allow"),
        ("http://a.org/" + "x/" * 50_000, "a.org", "/" + "x/" * 50_000, None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, "", "casino.net/", "://")],
    ]
    pages_df = pages(spark, [(None, case[0], None) for case in cases])
    classified_df = classify_urls(pages_df, build_rule_table(spark, queries.SITE_RULES))
    assert collect_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == Counter(cases)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(classified_df)
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_rule_index_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    tokens = ["ab", "abc", "b", "cab", "d1"]

    def join_random_tokens(separators, count):
        first = rng.choice(tokens)
        return first + "".join(
            rng.choice(separators) + rng.choice(tokens) for _ in range(count)
        )

    addresses = sorted({join_random_tokens("./-", 5) for _ in range(300)})
    patterns = {
        join_random_tokens("./-*", 2): rng.choice(["block", "block", "allow"])
        for _ in range(40)
    }
    patterns["*1.d*"] = "block"

    def get_expected_verdict(address):
        matched_verdicts = {
            verdict
            for pattern, verdict in patterns.items()
            if fnmatch.fnmatch(f" {address} ", f"*[!a-z0-9]{pattern}[!a-z0-9]*")
        }
        return "block" if matched_verdicts == {"block"} else "allow"

    invalid_rules = [
        ("pattern", None, "block"),
        ("pattern", "", "block"),
        ("pattern", "b", None),
    ]
    rules_df = frame(
        spark,
        [("pattern", *rule) for rule in patterns.items()] * 2 + invalid_rules,
        RULES_SCHEMA,
    )
    classified_df = classify_urls(
        pages(spark, [(1, f"http://{address}", None) for address in addresses]),
        rules_df,
    )
    expected = [
        (f"http://{address}", get_expected_verdict(address)) for address in addresses
    ]
    assert sorted(collect_tuples(classified_df.select("url", "verdict"))) == expected


def test_rules_are_indexed_by_rarest_complete_token(spark):
    addresses_df = frame(
        spark, [("a.com/free",), ("b.com/free-bets",)], "address string"
    )
    index_df = build_rule_index(
        addresses_df,
        build_rule_table(spark, {}, ["free-bets", "com/free-gift*", "*x*"]),
    )
    expected = {"free-bets": "bets", "com/free-gift*": "com", "*x*": ""}
    assert dict(collect_tuples(index_df.select("ruling.rule", "token"))) == expected


def test_empty_input_returns_no_rows_and_empty_rules_use_default_verdict(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()
    assert classify_urls(pages(spark, []), build_rule_table(spark, {})).isEmpty()
    classified_df = classify_urls(
        pages(spark, [(1, "http://a/", None)]), frame(spark, [], RULES_SCHEMA), "block"
    )
    assert collect_tuples(classified_df.select("verdict")) == [("block",)]
