"""Test robots.txt matching against a reference implementation of RFC 9309, using synthetic files and URLs."""

import random
import re

from rostrum.operators.robots import with_permissions
from tests.support import assert_rows


def is_allowed(rules, path):
    def matches(pattern):
        regex = ".*".join(map(re.escape, pattern.removesuffix("$").split("*")))
        return (
            re.fullmatch(regex, path)
            if pattern.endswith("$")
            else re.match(regex, path)
        )

    matching_rules = [
        (len(pattern.encode()), directive == "Allow")
        for directive, pattern in rules
        if pattern and matches(pattern)
    ]
    return max(matching_rules, default=(0, True))[1]


def evaluate_permissions(spark, robots_by_host, urls):
    robots_df = spark.createDataFrame(
        list(robots_by_host.items()), "host string, robots_txt string"
    )
    return with_permissions(
        spark.createDataFrame(zip(urls), "url string"), robots_df
    ).select("url", "allowed")


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(0)

    def generate_path(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randrange(5)))

    def generate_rule():
        return rng.choice(["Allow", "Disallow"]), rng.choice(
            ["/", "/", ""]
        ) + generate_path("aab/**$.|%é")

    rules = {f"host{i}": [generate_rule() for _ in range(i % 12)] for i in range(200)}
    robots_by_host = {
        host: "User-agent: *\n" + "\n".join(map(": ".join, host_rules))
        for host, host_rules in rules.items()
    }
    paths = {"/" + generate_path("aab/$.|%é") for _ in range(150)}
    expected = {
        f"http://{host}{path}": is_allowed(rules[host], path)
        for host in rules
        for path in paths
    }
    assert 0.3 < sum(expected.values()) / len(expected) < 0.9
    assert_rows(evaluate_permissions(spark, robots_by_host, expected), expected.items())


def test_large_files_and_wildcard_patterns_are_not_truncated(spark):
    rules = [f"Disallow: /{i}/" for i in range(20_000)] + [
        "Disallow: /" + "*a" * 200 + "b"
    ]
    expected = {
        "/0/x": False,
        "/19999/x": False,
        "/20000/x": True,
        "/" + "a" * 5_000: True,
        f"/{'a' * 200}b": False,
    }
    permissions_df = evaluate_permissions(
        spark,
        {"h": "\n".join(["User-agent: *", *rules])},
        [f"http://h{path}" for path in expected],
    )
    assert_rows(
        permissions_df,
        [(f"http://h{path}", allowed) for path, allowed in expected.items()],
    )
