"""URL allowlist and blocklist matching for rule sets of any size, using only built-in Spark functions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.columns import ascii_lower, column, sanitize_text
from hazecast.llm.prefix_sweep import with_prefix_stack
from hazecast.storage.scratch import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` (host and path, or null) and `verdict` per page.

    The host follows the first `://`, includes the port and is ASCII-lowercased. A rule (see `RULE_SCHEMA`)
    matches its host and all subdomains when its path is a prefix of the URL's; an empty rule host matches every
    host. The longest rule takes precedence, with ties going to block rules and then to the lexicographically
    last rule. Unmatched URLs get the `default` verdict.

    Matching takes two prefix sweeps. The first, over reversed hosts, collects the rule domains that match each
    URL. The second, over the paths within each of those domains, leaves the longest match on top of the stack.

    A URL that is null or lacks `://` has an empty host and path. Each row of `pages` produces one output row,
    including duplicates and rows with a null id; other columns are dropped. Rules with a null host or unknown
    action are ignored, null paths are treated as empty, and rules are deduplicated. Either input may be empty.
    """
    host, path = (
        F.regexp_extract(sanitize_text(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select(
        column(id_column).alias("page_id"),
        ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    rules = _normalize_rules(rules)

    domains = rules.selectExpr("domain AS key", "domain AS entry").distinct()
    # Materialize a unique row id so that both sweeps can spread duplicate rows across partitions and avoid skew.
    urls_with_id = materialize_as_parquet(
        urls.withColumn("serial", F.monotonically_increasing_id()), "urls"
    )
    urls_with_domains = with_prefix_stack(
        urls_with_id.withColumn("key", reversed_host(F.col("host"))), domains
    )
    urls_with_domains = materialize_as_parquet(urls_with_domains, "enclosed-urls")

    path_keys = urls_with_domains.selectExpr(
        "serial", "path", "explode(stack) AS domain"
    ).select("serial", _path_key())
    matches = with_prefix_stack(path_keys, rules.select(_path_key(), "entry")).filter(
        "size(stack) > 0"
    )
    best_matches = matches.groupBy("serial").agg(
        F.expr("max(element_at(stack, -1)) AS winner")
    )
    verdict = F.coalesce("winner.action", F.lit(default)).alias("verdict")
    return urls_with_domains.join(best_matches, "serial", "left").select(
        *urls.columns, "winner.rule", verdict
    )


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (action, host, path) rules. Prefer reading large lists from files."""
    rules_json = json.dumps(
        [{"action": action, "host": host, "path": path} for action, host, path in rules]
    )
    return spark.tvf.inline(
        F.from_json(F.lit(rules_json), f"array<struct<{RULE_SCHEMA}>>")
    )


def reversed_host(host: Column) -> Column:
    """Convert `www.example.org` to `org.example.www.`, so that subdomain matching becomes prefix matching."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key() -> Column:
    """Build the `domain#path` key. The separator is unambiguous because a URL's host never contains `#`."""
    return F.concat("domain", F.lit("#"), "path").alias("key")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules to one `entry` per `domain` and `path`. Greater entries take precedence."""
    valid = rules.filter(F.col("host").isNotNull() & F.col("action").isin(ALLOW, BLOCK))
    normalized = valid.select(
        "action",
        ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
    )
    domain = (
        F.when(F.col("host") == "", "")
        .otherwise(reversed_host(F.col("host")))
        .alias("domain")
    )
    entry = F.expr(
        "max(struct(length(host || path) AS length, action, host || path AS rule)) AS entry"
    )
    return normalized.groupBy(domain, "path").agg(entry)
