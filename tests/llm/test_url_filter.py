import pytest
from pyspark.sql.functions import col

from strikeline.llm.queries import URL_RULES
from strikeline.llm.url_filter import filter_urls, is_mostly_symbols
from tests.llm.corpora import collect_by_id, table

PAGE_SCHEMA = "page_id long, url string, bad boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/x" * 5000
    cases = {
        "https://A.Example.NET/en/1?q=/de/#top": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "ftp://example.com/de/a://b": (
            "example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.ORG/fr/\n#?": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "://host?a/b": ("host", "", None, "allow"),
        f"http://deep.test{deep_path}": ("deep.test", deep_path, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    actual = collect_by_id(
        filter_urls(
            table(spark, [*rows, rows[0], (None, "http://a/", None)], PAGE_SCHEMA),
            URL_RULES,
        )
    )
    assert {
        page_id: tuple(row.values())[:4] for page_id, row in actual.items()
    } == dict(enumerate(cases.values()))


def test_templates_generalise_merge_and_classify_unlabelled_pages(spark):
    usernames = "abcdefghijklmnopqrst"
    labelled = [
        (f"a.test/{section}/{n}.html", n == 0)
        for section in ("news", "blog")
        for n in range(20)
    ]
    labelled += [
        (f"a.test/{section}/{n}.html", True)
        for section in ("ads", "promo")
        for n in range(6)
    ]
    labelled += [
        (f"b.test/user/{name}/{tab}", tab == "spam")
        for name in usernames
        for tab in ("posts", "spam")
    ]
    labelled += [
        ("b.test/ads/1.html", True),
        *((f"c.test/{n}{'ab' * 10}", False) for n in range(5)),
    ]
    expected = {
        "a.test/news/777.html": ("/(blog|1 more)/{n}.html", 3 / 44, "allow"),
        "a.test/promo/777.html": ("/(ads|1 more)/{n}.html", 13 / 16, "block"),
        "b.test/user/zoe/spam": ("/user/*/spam", 21 / 24, "block"),
        "b.test/user/zoe/posts/": ("/user/*/posts", 1 / 24, "allow"),
        "b.test/ads/2.html": ("/*/*", 2 / 5, "allow"),
        f"c.test/9{'fe' * 10}": ("/{id}", 1 / 9, "allow"),
        "d.test/": ("/", 1 / 4, "allow"),
    }
    pages = [*((url, None) for url in expected), *labelled]
    rows = [
        (page_id, f"https://{url}", is_bad)
        for page_id, (url, is_bad) in enumerate(pages)
    ]
    actual = collect_by_id(
        filter_urls(table(spark, rows, PAGE_SCHEMA), is_bad=col("bad"))
    )
    assert len(actual) == len(rows)
    for page_id, (template, purity, verdict) in enumerate(expected.values()):
        row = actual[page_id]
        assert (row["template"], row["purity"], row["verdict"]) == (
            template,
            pytest.approx(purity),
            verdict,
        )


def test_symbol_heavy_pages_are_labelled_bad(spark):
    # The low-quality content is synthetic test data.
    cases = {
        "<p>Plain words &amp; é.</p><script>1+1;{}[]</script>": False,
        "<b>a### b$$$</b>": True,
        "": True,
        None: None,
    }
    pages = table(spark, enumerate(cases), "page_id long, html string")
    actual = collect_by_id(
        pages.select("page_id", is_mostly_symbols(col("html")).alias("bad"))
    )
    assert [actual[page_id]["bad"] for page_id in range(len(cases))] == list(
        cases.values()
    )


def test_empty_table(spark):
    result_df = filter_urls(table(spark, [], PAGE_SCHEMA), URL_RULES)
    assert (
        result_df.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
        and result_df.isEmpty()
    )
