"""Allow/block URL filtering with pattern rules indexed by their rarest literal token.

A rule can only match a URL that contains all of the rule's literal tokens. Each rule is therefore indexed by the token
that occurs in the fewest URLs. Joining on a URL's tokens yields its candidate rules, and only their regexes are
evaluated. Rules are a regular DataFrame, so there can be millions of them, and everything runs in the JVM.

A pattern is a host followed by an optional path starting at the first `/`. It matches that host and its subdomains,
and its path is matched as a prefix. `*` matches any characters within the host or the path, and `^` matches a token
boundary: `*^casino^*` matches `www.casino-win.org` but not `cassinocasinos.org`.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from wickline.functions.columns import ColumnOrName
from wickline.operators.skew import SALT, salt_column
from wickline.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "pattern string, action string, priority int"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
_LITERAL_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"

# Added to every URL's tokens. This is the fallback index key for rules whose tokens are all adjacent to a wildcard.
_UNIVERSAL_TOKEN = ""


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host (after the first `://`, up to `/`, `?` or `#`), or an empty string."""
    return _ascii_lower(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path (after the host, up to `?` or `#`), or an empty string."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (pattern, action, priority) tuples."""
    structs = [struct(*map(lit, rule)) for rule in rules]
    return spark.range(0, 1, 1, 1).select(
        inline(array(*structs).cast(f"array<struct<{RULE_SCHEMA}>>"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's page_id, url, host and path, the winning rule's pattern and priority, and the verdict.

    Matching rules are ranked by highest priority, then longest pattern, then block over allow, then lexicographically
    greatest pattern. If no rule matches, the pattern is null and the verdict is `default`. Rules with a null pattern or
    action are ignored, and a null priority is treated as 0. A URL that is null or has no `://` gets an empty host and
    path. URLs are never truncated for matching. Null ids are preserved, rows are deduplicated on id and URL, and empty
    input produces empty output.
    """
    urls = pages.select(col(id_column).alias("page_id"), col(url_column).alias("url"))
    urls = urls.withColumns({"host": url_host("url"), "path": url_path("url")})
    host_and_path = concat("host", "path")
    tokens = urls.select(
        "*",
        salt_column(pages.sparkSession, "page_id").alias(SALT),
        explode(_extract_tokens(host_and_path, _TOKEN_PATTERN)).alias("token"),
    )
    index = materialize(index_rules(rules, tokens), "rule-index")
    join_condition = (
        (tokens["token"] == index["token"])
        & (tokens[SALT] == index[SALT])
        & regexp_like(host_and_path, "regex")
    )
    precedence = struct(
        "priority", length("pattern"), col("action") == BLOCK, "pattern", "action"
    )
    best_matches = (
        tokens.join(index, join_condition, "left")
        .groupBy(*urls.columns)
        .agg(F.max(precedence).alias("rule"))
    )
    verdict = coalesce("rule.action", lit(default))
    return best_matches.select(
        *urls.columns, "rule.pattern", "rule.priority", verdict.alias("verdict")
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule and its regex by its rarest token, replicated for each salt of the URLs containing that token.

    Rules with a token that occurs in no URL cannot match and are dropped.
    """
    token_stats = url_tokens.groupBy("token").agg(
        count("*").alias("urls"), collect_set(SALT).alias(SALT)
    )
    host = _ascii_lower(regexp_extract("pattern", "^[^/]*", 0))
    path = regexp_extract("pattern", "(?s)/.*", 0)
    # The path is matched as a prefix, so its last token may be part of a longer token in the URL.
    prefix_pattern = concat(host, when(path == "", "/").otherwise(path), lit("*"))
    rule_tokens = rules.dropna(subset=["pattern", "action"]).select(
        "pattern",
        "action",
        coalesce("priority", lit(0)).alias("priority"),
        explode(_extract_tokens(prefix_pattern, _LITERAL_TOKEN_PATTERN)).alias("token"),
    )
    token_stats = materialize(
        token_stats.join(rule_tokens.select("token").distinct(), "token"), "token-usage"
    )
    token_rank = struct(coalesce("urls", lit(0)), -length("token"), "token")
    indexed_rules = rule_tokens.join(token_stats.drop(SALT), "token", "left").groupBy(
        "pattern", "action", "priority"
    )
    indexed_rules = indexed_rules.agg(F.min(token_rank)["token"].alias("token")).join(
        token_stats, "token"
    )
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]"),
        lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, "."),
    )
    return indexed_rules.select(
        "token",
        explode(SALT).alias(SALT),
        "pattern",
        "action",
        "priority",
        regex.alias("regex"),
    )


def _extract_tokens(text: Column, token_regex: str) -> Column:
    return array_append(
        array_distinct(regexp_extract_all(text, lit(token_regex), 0)), _UNIVERSAL_TOKEN
    )


def _wildcard_to_regex(pattern: Column, char_class: str) -> Column:
    """Convert a wildcard pattern to a regex. All wildcards but the last use lazy atomic groups to avoid backtracking."""
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = replace(escaped, lit("^"), lit(_TOKEN_BOUNDARY_PATTERN))
    with_atomic_groups = regexp_replace(
        with_boundaries, r"\*([^*]*)(?=\*)", f"(?>{char_class}{{0,}}?$1)"
    )
    return replace(with_atomic_groups, lit("*"), lit(f"{char_class}*"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
