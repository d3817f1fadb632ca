"""Rule-based URL filtering that also blocks the aliases of blocked URLs.

Redirects and canonical links form a graph in which each connected component is the set of URLs for
one page. A block on any URL propagates to its entire component, except for URLs that a rule
explicitly allows. The implementation uses only DataFrame operations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import urls
from candlemill.llm.columns import pack_row, unpack_row
from candlemill.operators.components import connected_components
from candlemill.operators.groups import salted_left_join
from candlemill.sources.stored import materialize

ALLOW = "allow"
BLOCK = "block"

# Rule tables up to this size are broadcast; larger ones use a salted shuffle join.
MAX_BROADCAST_BYTES = 32 * 2**20

_RULE_OVERHEAD_BYTES = 64


def create_rule_table(
    spark: SparkSession, block: Sequence[str] = (), allow: Sequence[str] = ()
) -> DataFrame:
    """A short list of rules, such as ``example.com/de/``, as a table of ``rule`` and ``action``."""
    rules = F.lit([*block, *allow]).cast("array<string>").alias("rule")
    actions = F.lit([BLOCK] * len(block) + [ALLOW] * len(allow)).cast("array<string>")
    return spark.range(1).select(F.inline(F.arrays_zip(rules, actions.alias("action"))))


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and redirects from ``pages(url, html)`` as ``(source, target)``."""
    references = F.explode(urls.extract_alias_references(F.col("html"))).alias(
        "reference"
    )
    raw_links = pages.select(F.col("url").alias("source"), references)
    target = urls.resolve_url(F.col("source"), F.col("reference"))
    return raw_links.select("source", target.alias("target"))


def with_url_verdict(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages(page_id, url)``.

    Each row of ``rules(rule, action)`` is a host with an optional path prefix, and ``allow`` or
    ``block``; invalid rows are ignored. A rule matches its host and all subdomains. The longest
    match takes precedence, and ``allow`` wins ties. A URL with no matching rule is blocked if
    ``links(source, target)`` connect it, in either direction, to a URL blocked by a rule, even if
    that URL was never crawled.

    Null URLs and URLs without a host have no aliases and are allowed. Duplicate rows are preserved.
    """
    rule_index = _RuleIndex(rules, max_broadcast_bytes)
    page_actions = rule_index.judge(
        pack_row(pages, url=F.col("url"), spread=F.xxhash64("page_id", "url"))
    )

    links = materialize(links.select("source", "target").distinct())
    link_urls = links.select(
        F.explode(F.array("source", "target")).alias("url")
    ).distinct()
    link_actions = rule_index.judge(link_urls.withColumn("spread", F.xxhash64("url")))
    seeds = page_actions.select("address", "action").union(
        link_actions.select("address", "action")
    )
    blocked = _expand_aliases(
        seeds.filter(F.col("action") == BLOCK).select("address"), links
    )

    alias_actions = blocked.withColumn("alias", F.lit(BLOCK))
    joined = salted_left_join(page_actions, alias_actions, "address", "spread")
    verdicts = joined.withColumn("verdict", F.coalesce("action", "alias", F.lit(ALLOW)))
    return unpack_row(verdicts, "host", "path", "rule", "verdict")


def _expand_aliases(normalized_urls: DataFrame, links: DataFrame) -> DataFrame:
    """Return the given normalized URLs and all their transitive aliases, deduplicated."""
    seeds = normalized_urls.distinct()
    edges = links.select(
        urls.normalize_url(F.col("source")), urls.normalize_url(F.col("target"))
    )
    components = connected_components(edges).toDF("address", "root")
    seed_roots = (
        components.join(seeds, "address")
        .select("root", F.lit(True).alias("reached"))
        .distinct()
    )
    aliases = salted_left_join(components, seed_roots, "root", "address").filter(
        "reached"
    )
    return seeds.union(aliases.select("address")).distinct()


class _RuleIndex:
    """Rules indexed by host, for lookup by each of a URL's parent domains."""

    def __init__(self, rules: DataFrame, max_broadcast_bytes: int) -> None:
        host = urls.ascii_lower(F.substring_index("rule", "/", 1))
        path_prefix = F.regexp_extract("rule", "(?s)/.*", 0)
        valid = rules.filter(F.col("action").isin(ALLOW, BLOCK) & (host != ""))
        # Field order defines precedence: the maximum struct is the rule that applies.
        entry = F.struct(
            F.length("rule").alias("length"),
            (F.col("action") == ALLOW).alias("allows"),
            F.concat(host, path_prefix).alias("rule"),
            path_prefix.alias("start"),
            "action",
        )
        self._by_site = valid.groupBy(host.alias("site")).agg(
            F.collect_set(entry).alias("entries")
        )
        size_estimate = F.sum(3 * F.octet_length("rule") + _RULE_OVERHEAD_BYTES)
        total_bytes, depths = valid.agg(
            size_estimate, F.collect_set(F.size(F.split(host, r"\.")))
        ).first()
        self._depths = sorted(depths)
        self._is_small = (total_bytes or 0) <= max_broadcast_bytes

    def judge(self, df: DataFrame) -> DataFrame:
        """Add each URL's ``host``, ``path``, ``address``, best-matching ``rule`` and ``action``."""
        url = F.col("url")
        url_cols = {
            "host": urls.host(url),
            "path": urls.path(url),
            "address": urls.normalize_url(url),
        }
        null_entry = F.lit(None).cast(
            self._by_site.schema["entries"].dataType.elementType
        )
        df = df.withColumns(url_cols | {"best": null_entry})
        for depth in self._depths:
            parent_domain = F.substring_index("host", ".", -depth)
            df = self._with_entries(df.withColumn("site", parent_domain))
            matches = F.filter(
                "entries", lambda entry: F.col("path").startswith(entry["start"])
            )
            df = df.withColumn("best", F.greatest("best", F.array_max(matches))).drop(
                "entries"
            )
        return df.withColumns(
            {"rule": F.col("best.rule"), "action": F.col("best.action")}
        )

    def _with_entries(self, df: DataFrame) -> DataFrame:
        if self._is_small:
            return df.join(F.broadcast(self._by_site), "site", "left")
        return salted_left_join(materialize(df), self._by_site, "site", "spread")
