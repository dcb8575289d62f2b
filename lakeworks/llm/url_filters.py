"""URL filtering with manual site rules, falling back to association rules mined from labeled URLs."""

from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.relations import pack_columns, unpack_columns
from lakeworks.operators.joins import lookup_join
from lakeworks.sources.workspace import materialize

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

Verdict = Literal["allow", "block"]


class SiteRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: Verdict
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 1),
        UPPER_CASE,
        UPPER_CASE.lower(),
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 2)


def url_tokens(url: Column) -> Column:
    """Return the sorted, distinct alphabetic tokens of the host and path, e.g. ``host:casino`` and ``path:en``."""

    def tokenize(prefix: str, component: Column) -> Column:
        tokens = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}+"), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(prefix), token))

    return F.array_sort(
        F.array_union(
            tokenize("host:", url_host(url)), tokenize("path:", url_path(url))
        )
    )


def _grow_frequent_patterns(bases: DataFrame, min_hits: float) -> DataFrame:
    """Extend each ``prefix`` by one token and keep the frequent patterns.

    ``hits`` counts the matching examples with the pattern's verdict, and ``misses`` counts those with another.
    """
    exploded = bases.select(
        "prefix", "verdict", "weight", F.explode("rest").alias("token")
    )
    candidates = exploded.withColumn("tokens", F.array_append("prefix", F.col("token")))
    counts = candidates.groupBy("tokens", "verdict").agg(F.sum("weight").alias("hits"))
    hits = F.col("hits")
    total = F.sum("hits").over(Window.partitionBy("tokens"))
    return counts.withColumns(
        {"misses": total - hits, "confidence": hits / total}
    ).filter(hits >= min_hits)


def _prune_redundant_patterns(
    patterns: DataFrame, parent_patterns: DataFrame
) -> DataFrame:
    """Keep the patterns in which every token eliminates at least one miss.

    A token that eliminates no misses cannot raise the confidence of the pattern or of any superset. Adds
    ``without``, the highest confidence among the subpatterns with one token removed.
    """
    subpatterns = patterns.withColumn(
        "part",
        F.explode(F.transform("tokens", lambda token: F.array_remove("tokens", token))),
    )
    parent_stats = parent_patterns.select(
        F.col("tokens").alias("part"),
        "verdict",
        F.struct("misses", "confidence").alias("simpler"),
    )
    improved = lookup_join(subpatterns, parent_stats, ["part", "verdict"]).filter(
        F.col("misses") < F.col("simpler.misses")
    )
    pattern_stats = improved.groupBy(*patterns.columns).agg(
        F.count("*").alias("useful"), F.max("simpler.confidence").alias("without")
    )
    return pattern_stats.filter(F.col("useful") == F.size("tokens")).drop("useful")


def _build_conditional_bases(bases: DataFrame, frontier: DataFrame) -> DataFrame:
    """Build the conditional pattern base of each ``frontier`` pattern, merging identical paths.

    The pattern becomes ``prefix``, and ``rest`` holds the more frequent tokens that can still extend it.
    """
    branches = frontier.groupBy(
        F.slice("tokens", 1, F.size("tokens") - 1).alias("prefix")
    ).agg(F.collect_set(F.element_at("tokens", -1)).alias("branches"))
    pruned = lookup_join(bases, branches, ["prefix"]).withColumn(
        "rest", F.array_intersect("rest", "branches")
    )
    paths = pruned.select(
        *bases.columns, F.posexplode("rest").alias("place", "token")
    ).select(
        F.array_append("prefix", F.col("token")).alias("prefix"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "verdict",
        "weight",
    )
    return (
        paths.filter(F.size("rest") > 0)
        .groupBy("prefix", "rest", "verdict")
        .agg(F.sum("weight").alias("weight"))
    )


def mine_url_rules(
    labeled_urls: DataFrame,
    min_support: float = 0.005,
    min_count: int = 5,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine association rules ``(tokens, verdict, confidence, support, index_token)`` from ``(url, verdict)`` examples.

    A token set is frequent if it occurs with a verdict in at least a ``min_support`` fraction of the examples and
    at least ``min_count`` times. A rule must reach ``min_confidence`` and have higher confidence than every subrule
    with one token removed. ``index_token`` is the rule's least frequent token.

    URLs are not truncated and rule length is unbounded. Patterns are extended by one token per pass over FP-growth
    conditional pattern bases, until no longer pattern can qualify. Examples with nulls and duplicates are dropped.
    """
    examples = materialize(labeled_urls.select("url", "verdict").dropna().distinct())
    total = max(examples.count(), min_count)
    min_hits = max(min_support * total, min_count)
    occurrences = examples.select(
        "url", "verdict", F.explode(url_tokens(F.col("url"))).alias("token")
    )
    frequent_tokens = (
        occurrences.groupBy("token")
        .agg(F.count("*").alias("uses"))
        .filter(F.col("uses") >= min_hits)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("uses", "token")))["token"]
    transactions = (
        lookup_join(occurrences, frequent_tokens, ["token"])
        .groupBy("url", "verdict")
        .agg(rarest_first.alias("rest"))
    )
    weighted_transactions = transactions.groupBy("rest", "verdict").agg(
        F.count("*").alias("weight")
    )
    bases = materialize(
        weighted_transactions.withColumn("prefix", F.array().cast("array<string>"))
    )
    levels = [
        materialize(
            _grow_frequent_patterns(bases, min_hits).withColumn("without", F.lit(0.0))
        )
    ]
    while not (frontier := levels[-1].filter(F.col("misses") > 0)).isEmpty():
        bases = materialize(_build_conditional_bases(bases, frontier))
        levels.append(
            materialize(
                _prune_redundant_patterns(
                    _grow_frequent_patterns(bases, min_hits), frontier
                )
            )
        )
    patterns = reduce(DataFrame.unionByName, levels)
    confidence = F.col("confidence")
    return patterns.filter(
        (confidence >= min_confidence) & (confidence > F.col("without"))
    ).select(
        F.array_sort("tokens").alias("tokens"),
        "verdict",
        "confidence",
        (F.col("hits") / total).alias("support"),
        F.col("tokens")[0].alias("index_token"),
    )


def _match_mined_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the top-ranked rule contained in each set of ``tokens``, using the rule's rarest token as the join key."""
    sort_keys = (-F.col("confidence"), -F.col("support"))
    postings = rules.select(
        "index_token",
        F.struct(*sort_keys, "verdict", "tokens", "confidence").alias("mined"),
    )
    probes = token_sets.withColumn("index_token", F.explode("tokens"))
    is_subset = F.size(F.array_except("mined.tokens", "tokens")) == 0
    matches = lookup_join(probes, postings, ["index_token"]).filter(is_subset)
    return matches.groupBy("tokens").agg(F.min("mined").alias("mined"))


def _match_longest_site_rule(
    host: Column, path: Column, rules: Sequence[SiteRule]
) -> Column:
    def match_rule(rule: SiteRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith("." + rule.host)
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<rule string, verdict string>"),
    )


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    mined_rules: DataFrame,
    default: Verdict = "allow",
) -> DataFrame:
    """Add ``host``, ``path``, site ``rule``, ``verdict`` and the best ``mined_rule`` to each ``(page_id, url)`` row.

    The longest matching site rule takes precedence, with ties broken by list order. Otherwise the mined rule with
    the highest ``confidence`` applies, with ties broken by highest support and then in favor of ``allow``. If no
    rule matches, the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. URLs are not truncated, and each row is
    classified independently.
    """
    url = F.col("url")
    parsed = pack_columns(
        pages,
        host=url_host(url),
        path=url_path(url),
        tokens=url_tokens(url),
        page_id=F.col("page_id"),
    )
    mined_matches = _match_mined_rules(parsed.select("tokens").distinct(), mined_rules)
    site_match = _match_longest_site_rule(F.col("host"), F.col("path"), site_rules)
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": site_match["rule"],
        "verdict": F.coalesce(
            site_match["verdict"], F.col("mined.verdict"), F.lit(default)
        ),
        "mined_rule": F.array_join("mined.tokens", " "),
        "confidence": F.col("mined.confidence"),
    }
    return unpack_columns(
        lookup_join(parsed, mined_matches, ["tokens"], "left", identity=["page_id"]),
        new_columns,
    )


def site_verdict(url: Column, site_rules: Sequence[SiteRule]) -> Column:
    """Return a URL's verdict using only the site rules, or null if none matches."""
    return _match_longest_site_rule(url_host(url), url_path(url), site_rules)["verdict"]
