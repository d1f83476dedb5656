import pytest
from pyspark.sql.functions import col, lit

from basketcast.llm.jobs import URL_RULES
from basketcast.llm.url_filter import (
    Rule,
    TemplateTreeConfig,
    classify_urls,
    looks_like_spam,
)
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import uses_python_workers, with_conflicting_columns


def make_pages_df(spark, rows):
    rows_with_ids = [
        (page_id, url, is_bad) for page_id, (url, is_bad) in enumerate(rows)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows_with_ids, "page_id bigint, url string, bad boolean")
    )


def make_slug(number):
    return "".join("abcdefghij"[int(digit)] for digit in str(number))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 20_000
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x=/#",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/10",
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://org/", "org", "/", "org/", "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (
            "x://É.com/de/\nhttp://b.org/",
            "É.com",
            "/de/\nhttp://b.org/",
            "com/de/",
            "block",
        ),
        ("http://telecom/de/", "telecom", "/de/", None, "allow"),
        (f"http://a.com/fr{deep_path}", "a.com", f"/fr{deep_path}", "com/fr/", "allow"),
        (":///de/", "", "/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = make_pages_df(spark, [(url, None) for url, *_ in cases])
    null_id_df = pages_df.where("page_id = 0").withColumn("page_id", lit(None))
    classified_df = classify_urls(
        pages_df.union(null_id_df).union(null_id_df),
        col("bad"),
        URL_RULES,
        TemplateTreeConfig(max_depth=2),
    )
    assert not uses_python_workers(classified_df)
    expected = [(None, *cases[0][1:])] * 2 + [
        (page_id, *case[1:]) for page_id, case in enumerate(cases)
    ]
    assert (
        collect_sorted_tuples(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
        == expected
    )


def test_template_tree_generalises_merges_and_blocks_only_high_purity_templates(spark):
    labelled_urls = [
        (f"http://shop.test/tag/{make_slug(n)}/{n}", n > 0) for n in range(20)
    ]
    labelled_urls += [
        (f"http://shop.test/{segment}/{n}.html", n == 0)
        for segment in "abcdefghij"
        for n in range(10)
    ]
    labelled_urls += [
        (f"http://blog.test/tag/{make_slug(n)}/{n}", False) for n in range(20)
    ]
    labelled_urls += [("http://once.test/page", True)]
    cases = {
        "http://shop.test/tag/unseen/999": ("/tag/*/*", "block"),
        "http://shop.test/tag/kept/999": ("/tag/*/*", "allow"),
        "http://shop.test/c/0.html": ("/*/*", "allow"),
        "http://blog.test/tag/unseen/999": ("/*/*/*", "allow"),
        "http://once.test/page": ("/*", "allow"),
    }
    pages_df = make_pages_df(spark, [(url, None) for url in cases] + labelled_urls)
    actual = collect_sorted_tuples(
        classify_urls(pages_df, col("bad"), [Rule("allow", "test", "/tag/kept/")])
    )[: len(cases)]
    assert [(template, verdict) for *_, verdict, template, _ in actual] == list(
        cases.values()
    )
    purity = (29 + 4 * 30 / (141 + 4)) / (120 + 4)
    for _ in range(3):
        purity = (19 + 4 * purity) / (20 + 4)
    assert actual[0][-1] == pytest.approx(purity)


def test_spam_heuristic_assigns_weak_labels(spark):
    # Synthetic pages.
    cases = [
        ("http://best-CASINO.test/", None, True),
        (
            "http://roads.test/",
            "<p>Plain words &amp; more.</p><script>$$$$$$$$</script>",
            False,
        ),
        (None, "<p>Buy$$$ now!!!</p>", True),
        ("http://empty.test/", "<p></p>", None),
    ]
    pages_df = spark.createDataFrame(cases, "url string, html string, expected boolean")
    assert pages_df.where(
        ~looks_like_spam(col("url"), col("html")).eqNullSafe(col("expected"))
    ).isEmpty()
