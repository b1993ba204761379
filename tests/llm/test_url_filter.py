from kithgate.llm import url_filter
from tests.llm.corpora import with_clashing_columns
from tests.support import create_df, collect_sorted_rows

RULES = [
    ("block", "net", "/"),
    ("allow", "Example.net", "/en/"),
    ("block", "example.com", "/de/"),
]


def run_url_filter(spark, pages, links=(), rules=RULES):
    return url_filter.filter_urls(
        with_clashing_columns(
            create_df(spark, "page_id long, url string", pages),
            "host",
            "verdict",
            "given_url",
        ),
        create_df(spark, "verdict string, host string, path string", rules),
        create_df(spark, "source_url string, target_url string", links),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "http://É.example.com/de/?to=http://x/",
            "É.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        (
            "http://example.com/de" + "x" * 50_000,
            "example.com",
            "/de" + "x" * 50_000,
            None,
            "allow",
        ),
        ("http://tied.example/a", "tied.example", "/a", "tied.example", "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    edge_case_rules = [
        ("block", "tied.example", None),
        ("allow", "tied.example", ""),
        (None, "com", ""),
        ("block", None, ""),
    ]
    result_df = run_url_filter(
        spark,
        enumerate(case[0] for case in cases),
        rules=[*RULES, *RULES, *edge_case_rules],
    )
    assert [row[1:6] for row in collect_sorted_rows(result_df)] == cases


def test_block_propagates_to_aliases_unless_overridden_by_allow(any_spark):
    blocked = "http://bad.example.net/"
    allowed = "http://example.net/en/"
    also_blocked = "http://example.com/de/"
    hops = [f"http://hop.example/{i}" for i in range(30)]
    links = [
        *zip(hops, [*hops[1:], blocked]),
        (hops[5], hops[0]),
        (hops[1], hops[1]),
        (hops[2], None),
        (None, allowed),
    ]
    links += [
        ("http://both.example/", allowed),
        (also_blocked, "http://both.example/"),
        ("http://a/", "http://b/"),
    ] * 2
    urls = [
        f"{hops[0].upper()}#top",
        hops[9],
        "http://both.example/",
        also_blocked,
        "http://a/",
        None,
    ]
    result_df = run_url_filter(
        any_spark, [*enumerate(urls), (1, hops[9]), (None, hops[3])], links
    )
    assert collect_sorted_rows(result_df, "page_id", "verdict", "reason") == [
        *((page_id, "block", "alias") for page_id in (None, 0, 1, 1)),
        *(
            (2, "allow", "alias"),
            (3, "block", "rule"),
            (4, "allow", "default"),
            (5, "allow", "default"),
        ),
    ]


def test_extracts_links_from_tags_ignoring_comments_and_scripts(spark):
    canonical_tag = '<link rel="canonical" href="/hidden">'
    markup = [
        "<LINK HREF='../b?x=1&amp;y=2' REL='Canonical'>",
        "x" * 300_000 + '<meta http-equiv="Refresh" content="0; URL=//other.example/">',
        f'<!-- {canonical_tag} --><script>"{canonical_tag}"</script><link rel="icon" href="canonical.png">',
        '<meta http-equiv="refresh" content="30"><link rel="canonical" href="http://[broken"><link rel=canonical>',
        None,
    ]
    pages_df = create_df(
        spark,
        "url string, html string",
        [("http://s.example/a/", html) for html in markup],
    )
    assert collect_sorted_rows(
        url_filter.extract_declared_links(pages_df).dropna(), "target_url"
    ) == [*(("http://other.example/",), ("http://s.example/b?x=1&y=2",))]


def test_infers_conventional_redirects(spark):
    urls = [
        "http://www.s.example/a/index.html?utm_source=x&id=2#f",
        "https://m.example/a/",
        "ftp://s.example/",
        None,
    ]
    redirects_df = url_filter.infer_redirects(create_df(spark, "url string", zip(urls)))
    assert collect_sorted_rows(redirects_df) == [
        (urls[0], "https://s.example/a?id=2"),
        (urls[1], "https://m.example/a"),
    ]


def test_handles_empty_pages_and_empty_rules(spark):
    assert collect_sorted_rows(run_url_filter(spark, [])) == []
    assert collect_sorted_rows(
        run_url_filter(spark, [(1, "http://example.net/")], rules=[]), "verdict"
    ) == [("allow",)]
