"""Test URL filtering against a brute-force match of every rule on every URL."""

import random
import re

from pyspark.sql.functions import lit

from tests.building import frame
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.corpus import pages, with_conflicting_columns
from wickline.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    index_rules,
    apply_url_rules,
    create_rule_table,
)
from wickline.operators.skew import SALT


def matches_url_pattern(pattern: str, host: str, path: str) -> bool:
    def to_regex(part: str) -> str:
        return (
            re.escape(part)
            .replace(r"\*", ".*")
            .replace(r"\^", r"(?:(?<![^\W_])|(?![^\W_]))")
        )

    host_part, slash, path_part = pattern.partition("/")
    return bool(
        re.fullmatch(rf"(.*\.)?{to_regex(host_part.lower())}", host)
        and re.match(to_regex(slash + path_part), path)
    )


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(5)

    def random_str(parts: str, max_parts: int) -> str:
        return "".join(rng.choices(parts.split(), k=rng.randint(1, max_parts)))

    urls = [
        (
            random_str("a b ab . . -", 6),
            rng.choice(["", "/" + random_str("a b A / . + $ (", 5)]),
        )
        for _ in range(1500)
    ]
    patterns = {
        random_str("a B ab . - * ^", 4)
        + rng.choice(["", "/" + random_str("a b A / . + $ ( * ^", 4)])
        for _ in range(400)
    }
    rules = [
        (pattern, rng.choice([ALLOW, BLOCK]), rng.randint(0, 1))
        for pattern in sorted(patterns)
        if pattern.strip("*^")
    ]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matches = [
            (priority, len(pattern), action == BLOCK, pattern, action)
            for pattern, action, priority in rules
            if matches_url_pattern(pattern, host, path)
        ]
        expected.append((page_id, *max(matches, default=(None, ALLOW))[-2:]))
    assert len({pattern for _, pattern, _ in expected}) > 30

    pages_df = pages(
        spark,
        [
            (page_id, f"http://{host}{path}?a.b", None)
            for page_id, (host, path) in enumerate(urls)
        ],
    )
    assert_same_rows(
        apply_url_rules(pages_df, frame(spark, RULE_SCHEMA, rules)).select(
            "page_id", "pattern", "verdict"
        ),
        expected,
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    token_counts = {"": 9, "com": 9, "shop": 4, "cart": 2, "item": 1}
    tokens = frame(
        spark,
        "token string",
        [(token,) for token, count in token_counts.items() for _ in range(count)],
    )
    patterns = ["shop.com/cart/", "shop.com/item", "item*.com", "*cart*", "unseen.com"]
    index = index_rules(
        create_rule_table(spark, [(pattern, BLOCK, 0) for pattern in patterns]),
        tokens.withColumn(SALT, lit(0)),
    )
    assert_same_rows(
        index.select("pattern", "token"),
        list(zip(patterns, ["cart", "shop", "com", ""])),
    )


def test_handles_url_and_rule_edge_cases(spark):
    long_url = "http://a.org/" + "a" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (None, "http://a.org/b"),
        (3, "http://A.ORG"),
        (3, "http://A.ORG"),
        (4, long_url),
        (5, f"{long_url}z"),
    ]
    rules = [
        ("a.org", ALLOW, None),
        ("a.org", BLOCK, 0),
        ("a.org/*a*a*a*a*z", ALLOW, 0),
        (None, BLOCK, 9),
        ("org", None, 9),
    ]
    pages_df = with_conflicting_columns(pages(spark, [(*row, None) for row in rows]))
    result = apply_url_rules(
        pages_df, frame(spark, RULE_SCHEMA, rules), default="unknown"
    )
    expected = [
        (1, "unknown"),
        (2, "unknown"),
        (None, BLOCK),
        (3, BLOCK),
        (4, BLOCK),
        (5, ALLOW),
    ]
    assert_same_rows(result.select("page_id", "verdict"), expected)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian",
        physical_plan(result).replace("ExistingRDD", ""),
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            pages(spark, []), create_rule_table(spark, [("com", BLOCK, 0)])
        ).collect()
        == []
    )
    result = apply_url_rules(
        pages(spark, [(1, "http://a.com/", None)]), frame(spark, RULE_SCHEMA, [])
    )
    assert result.first().verdict == ALLOW
