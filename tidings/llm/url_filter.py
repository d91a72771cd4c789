"""Allows or blocks pages by URL rules, with built-in functions only.

A rule names a host and a path prefix. Rules are indexed by their rarest literal
token (a host label or a part of the path between slashes and dots). A URL's own tokens look up the
few rules that could apply, and only those run their regular expression. The
index is a literal of the plan, so judging needs no join and no shuffle.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .line_dedup import CAPITALS, SMALL

MAX_RULES = 100_000
#: What separates the tokens of rules and URLs alike.
TOKEN_ENDS = "[/.]"
INDEX_TYPE = "array<array<struct<token:string,pattern:string,rule:string,verdict:string>>>"


class UrlRule(NamedTuple):
    """``verdict`` for a host, its subdomains and paths that start with ``path``; ``*`` in it stands for any run."""

    verdict: str
    host: str
    path: str = "/"


SITE_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

#: The same verdicts in DuckDB's SQL for SITE_RULES, over a table pages(page_id, url).
URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), split AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?#]*') ELSE '' END AS raw_host, url FROM pages
), parts AS (
    SELECT page_id, url, translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           CASE WHEN contains(url, '://') THEN regexp_extract(substr(url, strpos(url, '://') + 3 + length(raw_host)), '^[^?#]*') ELSE '' END AS path
    FROM split
)
SELECT page_id, host, path,
       (SELECT max_by(r.host || r.path, length(r.host || r.path)) FROM rules r
        WHERE ends_with('.' || parts.host, '.' || r.host) AND starts_with(parts.path, r.path)) AS rule,
       coalesce((SELECT max_by(r.verdict, length(r.host || r.path)) FROM rules r
        WHERE ends_with('.' || parts.host, '.' || r.host) AND starts_with(parts.path, r.path)), 'allow') AS verdict
FROM parts
"""


def rule_tokens(rule: UrlRule) -> list[str]:
    """Literal tokens that every URL under the rule has: host labels and parts of the path closed on both sides."""
    parts = re.split(TOKEN_ENDS, rule.path)[1:-1]
    return [t for t in [*rule.host.lower().split("."), *parts] if t and "*" not in t]


def rule_index(rules: Sequence[UrlRule]) -> str:
    """The rules as JSON: hash buckets, each with the rules whose rarest token falls there."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; the index is part of the plan and takes {MAX_RULES} at most")
    seen = Counter(t for rule in rules for t in set(rule_tokens(rule)))
    buckets: list[list[dict[str, str]]] = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        if not rule.path.startswith("/") or not rule_tokens(rule):
            raise ValueError(f"a rule needs a host with a literal label and a path that starts with '/': {rule}")
        token = min(rule_tokens(rule), key=lambda t: (seen[t], t))
        host = re.escape(rule.host.lower())
        path = ".*".join(re.escape(part) for part in rule.path.split("*"))
        buckets[zlib.crc32(token.encode()) % len(buckets)].append(
            {"token": token, "pattern": f"(?s)^(?:[^/]*\\.)?{host}{path}", "rule": rule.host.lower() + rule.path, "verdict": rule.verdict}
        )
    return json.dumps(buckets)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no ``://``."""
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, F.substr(url, scheme + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, CAPITALS, SMALL), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict of each ``url``.

    The longest fitting rule decides (the last in text order among equally
    long ones); ``rule`` is null and ``verdict`` the default where none fits,
    which is also so for null and malformed URLs. Every row comes back;
    columns of ``pages`` with the names of the new ones are replaced.
    """
    index = F.from_json(F.lit(rule_index(rules)), INDEX_TYPE)
    buckets = 2 * len(rules) + 1
    host, path = url_parts(F.col("url"))
    new = ["host", "path", "rule", "verdict"]
    parts = pages.drop("host", "path").withColumns({"host": host, "path": path})
    target = F.concat("host", "path")

    def fitting(token: Column) -> Column:
        bucket = F.get(index, (F.crc32(token.cast("binary")) % buckets).cast("int"))
        return F.filter(bucket, lambda rule: (rule["token"] == token) & F.regexp_like(target, rule["pattern"]))

    found = F.flatten(F.transform(F.array_distinct(F.split(target, TOKEN_ENDS)), fitting))
    ranked = F.transform(found, lambda r: F.struct(F.length(r["rule"]).alias("size"), r["rule"].alias("rule"), r["verdict"].alias("verdict")))
    best = parts.withColumn("_best", F.array_max(ranked))
    return best.select(
        *[c for c in pages.columns if c not in new],
        "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page under SITE_RULES."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES)
