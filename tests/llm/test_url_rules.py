import random

import pytest

from postlake.llm.queries import URL_RULES, url_verdicts
from postlake.llm.url_rules import apply_url_rules, create_rule_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_dataset_path,
    get_physical_plan,
    settings,
)


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_edge_case_urls_return_expected_results(spark):
    deep_host = "a." * 5_000 + "example.net"
    deep_path = "/en" + "/b" * 5_000
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("http://", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/1?x=/",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://É.planet/#://x.net/", "É.planet", "/", None, "allow"),
        ("x://example.com/de/\n", "example.com", "/de/\n", "example.com/de/", "block"),
        (
            f"http://{deep_host}{deep_path}",
            deep_host,
            deep_path,
            "example.net/en/",
            "allow",
        ),
    ] * 2
    urls_df = with_conflicting_columns(
        create_urls_df(spark, [case[0] for case in cases]), "host", "rule"
    )
    actual = apply_url_rules(urls_df, create_rule_table(spark, URL_RULES)).collect()
    assert_same_rows(
        [(r.url, r.host, r.path, r.rule, r.verdict) for r in actual], cases
    )
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_random_rules_match_brute_force_despite_prefix_collisions(spark, prefix_bytes):
    rng = random.Random(prefix_bytes)

    def generate_host_and_path(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3, 5))
        for _ in range(200)
    ]
    url_parts = [generate_host_and_path(4, 8) for _ in range(600)]

    def get_expected_row(host, path):
        matching_rules = [
            (
                len(suffix + prefix),
                verdict == "block",
                len(suffix),
                suffix + prefix,
                verdict,
            )
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return host, path, *max(matching_rules, default=(None, "block"))[-2:]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        urls_df = create_urls_df(
            spark, [f"http://{host}{path}" for host, path in url_parts]
        )
        result = apply_url_rules(
            urls_df, create_rule_table(spark, rules), "block", prefix_bytes
        ).drop("url")
        assert_same_rows(result, [get_expected_row(*parts) for parts in url_parts])
    assert "NestedLoop" not in get_physical_plan(
        result
    ) and "Cartesian" not in get_physical_plan(result)


def test_edge_case_rules_and_empty_inputs(spark):
    urls_df = create_urls_df(spark, ["http://a.example"])
    edge_case_rules_df = create_rule_table(
        spark, [("allow", None, "/"), ("block", "EXAMPLE", None)] * 2
    )
    assert apply_url_rules(urls_df, edge_case_rules_df).first()[-2:] == (
        "example",
        "block",
    )
    assert apply_url_rules(urls_df, create_rule_table(spark, [])).first()[-2:] == (
        None,
        "allow",
    )
    assert not apply_url_rules(create_urls_df(spark, []), edge_case_rules_df).collect()
    with pytest.raises(ValueError, match="2 rules"):
        apply_url_rules(
            urls_df,
            create_rule_table(
                spark, [("deny", "example", "/"), (None, "example", "/")]
            ),
        )


def test_url_verdicts_matches_reference_sql(spark):
    data_dir = get_dataset_path("sf0.01")
    assert_same_rows(
        url_verdicts(spark, data_dir), run_reference_sql(data_dir, "url_verdicts")
    )
