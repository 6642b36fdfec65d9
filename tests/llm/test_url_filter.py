"""Tests that compare the URL filter's prefix sweeps with brute-force rule matching. All URLs are synthetic."""

import random
from collections import Counter

from hazecast.llm import prefix_sweep
from hazecast.llm.queries import URL_RULES
from hazecast.llm.ranges import even_splitters
from hazecast.llm.url_filter import judge_urls, create_rule_table
from tests.llm.texts import uses_python_workers, table, with_clashes

PAGES_SCHEMA = "page_id long, url string"


def test_handles_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "HTTP://WWW.Éxample.NET/EN/#/en/": ("www.Éxample.net", "/EN/", "net/", "block"),
        "://a.b.example.net/en/x?u=ftp://y": (
            "a.b.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net-x/": ("example.net-x", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.com/de/\n"
        + "🧿"
        * 50_000: ("example.com", "/de/\n" + "🧿" * 50_000, "example.com/de/", "block"),
        "file:///fr/": ("", "/fr/", None, "allow"),
    }
    rows = [
        *enumerate(expected),
        *[(None, "http://internet/")] * 2,
        (5, list(expected)[5]),
    ]
    result_df = judge_urls(
        with_clashes(table(spark, rows, PAGES_SCHEMA)),
        create_rule_table(spark, URL_RULES),
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (page_id, *expected[url]) for page_id, url in rows
    )
    assert not uses_python_workers(result_df)


def test_many_nested_rules_match_brute_force(spark):
    rng = random.Random(4)

    def generate_host_and_path(min_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(min_labels, 4))
        )
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(1)) for _ in range(400)
    ] + [("block", "", "/xyx")]
    url_parts = [generate_host_and_path(0) for _ in range(2000)] + [
        ("a.a", "/x")
    ] * 1000

    def find_longest_match(host, path):
        matching_rules = [
            (len(domain + prefix), action, domain + prefix)
            for action, domain, prefix in rules
            if (not domain or f".{host}".endswith(f".{domain}"))
            and path.startswith(prefix)
        ]
        return max(matching_rules, default=(0, "block", None))[:0:-1]

    pages_df = table(
        spark,
        [(n, f"https://{host}{path}") for n, (host, path) in enumerate(url_parts)],
        PAGES_SCHEMA,
    )
    invalid_rules = [("allow", None, "/"), ("maybe", "a", "/"), (None, "b", "/")]
    actual_rows = judge_urls(
        pages_df,
        create_rule_table(spark, rules + rules[:50] + invalid_rules),
        default="block",
    ).collect()
    assert sorted(map(tuple, actual_rows)) == [
        (n, *parts, *find_longest_match(*parts)) for n, parts in enumerate(url_parts)
    ]


def test_range_partitioning_splits_hot_key(spark):
    keys_df = spark.range(30_000).selectExpr(
        "struct(if(id % 3 = 0, 'hot', string(id)) AS name, id) AS key"
    )
    partition_sizes_df = keys_df.groupBy(
        even_splitters(keys_df, "key").range_of(keys_df.key)
    ).count()
    assert max(row["count"] for row in partition_sizes_df.collect()) < 2500


def test_duplicate_rows_do_not_skew_partitions_in_either_sweep(spark, monkeypatch):
    max_partition_fractions = []

    def spy_even_splitters(df, key):
        splitters = even_splitters(df, key)
        partition_sizes = [
            row["count"]
            for row in df.groupBy(splitters.range_of(df[key])).count().collect()
        ]
        max_partition_fractions.append(max(partition_sizes) / sum(partition_sizes))
        return splitters

    monkeypatch.setattr(prefix_sweep, "even_splitters", spy_even_splitters)
    result_df = judge_urls(
        table(spark, [(1, "http://a.net/")] * 5000, PAGES_SCHEMA),
        create_rule_table(spark, URL_RULES),
    )
    assert result_df.collect() == [(1, "a.net", "/", "net/", "block")] * 5000
    assert [fraction < 0.1 for fraction in max_partition_fractions] == [True, True]


def test_handles_empty_tables(spark):
    assert (
        judge_urls(
            table(spark, [], PAGES_SCHEMA), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    result_df = judge_urls(
        table(spark, [(1, "http://a/b")], PAGES_SCHEMA), create_rule_table(spark, [])
    )
    assert result_df.collect() == [(1, "a", "/b", None, "allow")]
