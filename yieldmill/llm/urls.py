"""URL filtering using a site list and association rules mined from labelled URLs.

A matching site rule takes precedence. Other URLs are blocked if they contain a frequent token
itemset that predicts a block with high confidence in the labelled data.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.llm.frames import join_results, document_key, store, store_and_clean_up
from yieldmill.operators.skew import look_up

ALLOW, BLOCK = "allow", "block"

# Host name keywords that indicate advertising, gambling, pharmacy, loan and adult sites.
SPAM_WORDS = (
    *("ads", "adserver", "spam"),
    *("bets", "betting", "casino", "jackpot", "poker"),
    *("cialis", "pills", "viagra"),
    "payday",
    *("adult", "escort", "porn", "xxx"),
)

# FP-growth enumerates every frequent subset of a basket, and n tokens have 2**n subsets.
MAX_TREE_TOKENS = 12

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_LABEL = "=blocked"


def url_host(url_col: str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return F.translate(_extract_url_part(url_col, 1), ascii_uppercase, ascii_lowercase)


def url_path(url_col: str) -> Column:
    """Extract the path, up to ``?`` or ``#``.

    A URL that is null or lacks ``://`` has an empty host and path.
    """
    return _extract_url_part(url_col, 2)


def url_tokens(url_col: str) -> Column:
    """Extract distinct lowercase letter sequences, prefixed ``host:``, ``path:`` or ``query:``."""

    def tokenize(group: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url_col, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    return F.array_distinct(
        F.concat(tokenize(1, "host:"), tokenize(2, "path:"), tokenize(3, "query:"))
    )


def build_site_list(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a small list of (verdict, host, path) rules."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed))


def apply_site_list(
    pages: DataFrame, sites: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and ``verdict`` (null if none matches).

    ``sites`` has the columns ``verdict``, ``host`` and ``path`` and may be of any size. A rule
    matches its host and all subdomains by path prefix. The longest rule takes precedence, and ties
    resolve to a block. Existing columns with the output names are overwritten.
    """
    key = document_key(id_col, url_col)
    max_depth = sites.agg(F.max(_count_host_labels("host"))).first()[0] or 1
    depths = F.sequence(F.lit(1), F.least(_count_host_labels("host"), F.lit(max_depth)))
    suffixes = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    parts = {"host": url_host(url_col), "path": url_path(url_col)}
    probes = pages.select(
        key.alias("key"), *[part.alias(name) for name, part in parts.items()]
    )
    probes = probes.select("key", "path", F.explode(suffixes).alias("host"))

    rules = sites.select("verdict", "host", F.col("path").alias("prefix"))
    rule = F.concat("host", "prefix")
    longest_matches = (
        look_up(probes, rules, "host", ["key"])
        .filter(F.startswith("path", "prefix"))
        .groupBy("key")
        .agg(
            F.max(F.struct(F.length(rule), "verdict", rule.alias("rule"))).alias("best")
        )
        .select("key", "best.rule", "best.verdict")
    )
    return join_results(
        pages,
        key,
        longest_matches,
        lambda hit: {**parts, "rule": hit.rule, "verdict": hit.verdict},
    )


def generate_weak_labels(
    pages: DataFrame, url_col: str = "url", spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return ``url`` and a heuristic ``blocked`` label for unlabelled ``apply_site_list`` output.

    A URL is labelled blocked if the site list blocks it or its host has one of ``spam_words``. All
    others are treated as negative examples, which keeps mined rules from overgeneralizing.
    """
    blocked = (
        F.col("verdict").eqNullSafe(BLOCK)
        | _spam_token(url_col, spam_words).isNotNull()
    )
    return pages.select(F.col(url_col).alias("url"), blocked.alias("blocked"))


def mine_token_rules(
    labelled: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    min_support: float = 0.0,
    min_urls: int = 3,
    min_confidence: float = 0.95,
) -> DataFrame:
    """Mine rules that predict a block: ``tokens``, ``support``, ``confidence`` and ``rarest``.

    A rule can have any number of tokens. The blocked URLs containing them must make up at least
    ``min_support`` of all labelled URLs and number at least ``min_urls``. A rule is pruned if a
    proper subset of its tokens is already a rule. All tokens are used, regardless of URL length.
    Rows with a null URL or label are dropped, and the rest are deduplicated.

    By default only ``min_urls`` applies, so a rare spam host yields a rule at any crawl size.
    """
    examples = store(
        labelled.select(url_col, F.col(label_col).cast("boolean"))
        .toDF("url", "blocked")
        .dropna()
        .distinct()
        .select(
            F.md5("url").alias("example"), "blocked", url_tokens("url").alias("tokens")
        )
    )
    n_examples = examples.count()
    min_count = max(min_urls, ceil(min_support * n_examples), 1)
    occurrences = examples.select(
        "example", "blocked", F.explode("tokens").alias("token")
    )
    frequent = store(
        occurrences.groupBy("token")
        .agg(F.count("*").alias("urls"), F.count_if("blocked").alias("blocked_urls"))
        .filter(F.col("blocked_urls") >= min_count)
    )
    baskets = store(
        look_up(
            occurrences,
            frequent,
            "token",
            ["example"],
            frequent.select("token", "urls"),
        )
        .groupBy("example", "blocked")
        .agg(F.collect_list("token").alias("items"))
    )
    confidence = F.col("blocked") / F.col("seen")
    is_rule = confidence >= min_confidence
    counts = store(
        _count_frequent_itemsets(baskets, min_count, is_rule).filter(
            is_rule | F.col("final")
        )
    )
    rules = counts.filter(is_rule).select(
        "tokens",
        (F.col("blocked") / max(n_examples, 1)).alias("support"),
        confidence.alias("confidence"),
    )
    # The first pass prunes most rules, so the second can afford to enumerate all proper subsets.
    for subsets_fn in (_leave_one_out_subsets, _proper_subsets):
        redundant = rules.select(
            "tokens", F.explode(subsets_fn("tokens")).alias("part")
        ).join(counts.select(F.col("tokens").alias("part")), "part", "left_semi")
        rules = store(rules.join(redundant, "tokens", "left_anti"))
    return store(
        rules.withColumn("token", F.explode("tokens"))
        .join(frequent, "token")
        .groupBy("tokens", "support", "confidence")
        .agg(F.min(F.struct("urls", "token"))["token"].alias("rarest"))
    )


def apply_token_rules(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Add each URL's highest-confidence match as ``token_rule`` and ``confidence``, or nulls.

    The inverted index keys each rule by its rarest token only, so a common token such as
    ``host:com`` produces few candidates. Existing columns with the output names are overwritten.
    """
    key = document_key(id_col, url_col)
    tokens = url_tokens(url_col)
    index = rules.select(
        F.col("rarest").alias("token"),
        F.struct("confidence", "support", "tokens").alias("rule"),
    )
    probes = pages.select(key.alias("key"), F.explode(tokens).alias("token"))
    index_matches = look_up(probes, index, "token", ["key"])
    candidates = index_matches.groupBy("key").agg(F.collect_set("rule").alias("rules"))

    def select_best_rule(hit: Column) -> dict[str, Column]:
        matches = F.filter(
            hit.rules, lambda rule: F.size(F.array_except(rule.tokens, tokens)) == 0
        )
        rule = F.array_max(matches)
        return {
            "token_rule": F.array_join(rule.tokens, " "),
            "confidence": rule.confidence,
        }

    return join_results(pages, key, candidates, select_best_rule)


def filter_urls(
    pages: DataFrame,
    sites: DataFrame,
    labelled: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    **thresholds: float,
) -> DataFrame:
    """Classify every row using the site list, falling back to mined token rules.

    ``labelled`` has ``url`` and ``blocked``. If omitted, labels come from ``generate_weak_labels``,
    and where no mined rule matches, a spam word in the host is used as the ``token_rule`` with null
    confidence. Adds the columns of ``apply_site_list`` and ``apply_token_rules``. ``verdict`` is
    never null: a URL that matches no rule, such as a null or empty one, is allowed. Duplicate rows
    are preserved. ``thresholds`` forwards ``min_support``, ``min_urls`` and ``min_confidence`` to
    ``mine_token_rules``.
    """
    site_results = apply_site_list(pages, sites, id_col, url_col)
    examples = (
        generate_weak_labels(site_results, url_col) if labelled is None else labelled
    )
    rules = store_and_clean_up(
        pages.sparkSession, lambda: mine_token_rules(examples, **thresholds)
    )
    token_verdict = F.when(F.col("token_rule").isNull(), ALLOW).otherwise(BLOCK)
    classified = apply_token_rules(site_results, rules, id_col, url_col)
    if labelled is None:
        spam_token = _spam_token(url_col, SPAM_WORDS)
        classified = classified.withColumn(
            "token_rule", F.coalesce("token_rule", spam_token)
        )
    return classified.withColumn("verdict", F.coalesce("verdict", token_verdict))


def _extract_url_part(url_col: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), _URL_PARTS, group)


def _spam_token(url_col: str, spam_words: Sequence[str]) -> Column:
    spam_tokens = F.lit([f"host:{word}" for word in spam_words]).cast("array<string>")
    return F.array_min(F.array_intersect(url_tokens(url_col), spam_tokens))


def _count_host_labels(host_col: str) -> Column:
    return F.array_size(F.split(host_col, r"\."))


def _leave_one_out_subsets(tokens_col: str) -> Column:
    return F.transform(tokens_col, lambda token: F.array_remove(tokens_col, token))


def _proper_subsets(tokens_col: str) -> Column:
    def extend_subsets(acc: Column, token: Column) -> Column:
        return F.concat(
            acc, F.transform(acc, lambda subset: F.array_append(subset, token))
        )

    initial = F.array(F.array()).cast("array<array<string>>")
    subsets = F.aggregate(tokens_col, initial, extend_subsets)
    return F.filter(
        subsets, lambda subset: F.size(subset).between(1, F.size(tokens_col) - 1)
    )


def _count_frequent_itemsets(
    baskets: DataFrame, min_count: int, is_rule: Column
) -> DataFrame:
    """Return ``blocked`` and ``seen`` counts of itemsets in at least ``min_count`` blocked baskets.

    FP-growth handles baskets of up to ``MAX_TREE_TOKENS`` tokens. Itemsets that occur in a longer
    basket are recounted over all baskets, and the higher count is kept. No proper superset of a
    ``final`` itemset is a minimal rule, and the counts of such supersets may omit long baskets.
    """
    is_long = F.size("items") > MAX_TREE_TOKENS
    n_short, n_long = baskets.agg(F.count_if(~is_long), F.count_if(is_long)).first()
    fp_growth_counts = _count_with_fp_growth(
        baskets.filter(~is_long), n_short, min_count
    )
    counts = [fp_growth_counts.withColumn("final", F.lit(False))]
    if n_long:
        counts += _count_levelwise(
            baskets.withColumn("is_long", is_long), min_count, is_rule
        )
    return (
        reduce(DataFrame.unionByName, counts)
        .filter(F.size("tokens") > 0)
        .groupBy("tokens")
        .agg(*[F.max(name).alias(name) for name in ("blocked", "seen", "final")])
    )


def _count_with_fp_growth(
    baskets: DataFrame, n_baskets: int, min_count: int
) -> DataFrame:
    """Count each frequent itemset, as ``blocked`` if it includes the label, else as ``seen``."""
    label = F.array_compact(F.array(F.when(F.col("blocked"), _LABEL)))
    labelled = baskets.select(F.concat("items", label).alias("items"))
    if n_baskets < min_count:
        itemsets = labelled.limit(0).withColumn("freq", F.lit(0).cast("long"))
    else:
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / n_baskets)
            .fit(labelled)
            .freqItemsets
        )
    has_label = F.array_contains("items", _LABEL)
    return itemsets.select(
        F.sort_array(F.array_remove("items", _LABEL)).alias("tokens"),
        F.when(has_label, F.col("freq")).alias("blocked"),
        F.when(~has_label, F.col("freq")).alias("seen"),
    )


def _count_levelwise(
    baskets: DataFrame, min_count: int, is_rule: Column
) -> Iterator[DataFrame]:
    """Yield counts of the frequent itemsets in long baskets, level by level as in Apriori.

    An itemset is ``final``, and not extended, if it is a rule, has a final subset, or has a
    redundant token that excludes no allowed URL: any longer rule would hold without that token.
    """
    candidates = baskets.withColumn("tokens", F.array().cast("array<string>"))
    next_items = F.filter(
        "items", lambda item: item > F.coalesce(F.array_max("tokens"), F.lit(""))
    )
    extensions = F.transform(next_items, lambda item: F.array_append("tokens", item))
    n_allowed = F.col("seen") - F.col("blocked")
    frontier = None
    while frontier is None or not frontier.isEmpty():
        candidates = candidates.withColumn("tokens", F.explode(extensions))
        counts = (
            candidates.groupBy("tokens")
            .agg(
                F.count_if("blocked").alias("blocked"),
                F.count("*").alias("seen"),
                F.bool_or("is_long").alias("in_long_basket"),
            )
            .filter(F.col("in_long_basket") & (F.col("blocked") >= min_count))
            .select("tokens", "blocked", "seen", is_rule.alias("final"))
        )
        if frontier is not None:
            subsets = frontier.select(
                F.col("tokens").alias("part"), n_allowed.alias("allowed_in_part")
            )
            has_redundant_token = F.count_if(
                n_allowed < F.col("allowed_in_part")
            ) < F.size("tokens")
            counts = (
                counts.withColumn("part", F.explode(_leave_one_out_subsets("tokens")))
                .join(subsets, "part", "left")
                .groupBy("tokens", "blocked", "seen")
                .agg((is_rule | has_redundant_token).alias("final"))
            )
        counts = store(counts)
        yield counts
        frontier = counts.filter(~F.col("final"))
        key_counts = frontier.select("tokens", "seen")
        candidates = look_up(
            candidates, frontier.select("tokens"), "tokens", ["example"], key_counts
        )
