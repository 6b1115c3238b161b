"""Site list matching on hand-written cases, and rule mining checked against brute force."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from yieldmill.llm.queries import SITE_RULES, url_verdicts
from yieldmill.llm.urls import (
    MAX_TREE_TOKENS,
    apply_site_list,
    filter_urls,
    mine_token_rules,
    build_site_list,
)

# All URLs in these tests are synthetic.
PAGE_SCHEMA = "page_id long, url string"
LABEL_SCHEMA = "url string, blocked boolean"
URL_CASES = {
    None: ("", "", None, None),
    "example.com/en/": ("", "", None, None),
    "http://example.com": ("example.com", "", None, None),
    "http://EXAMPLE.com/en/x?y#z": ("example.com", "/en/x", "example.com/en/", "block"),
    "http://É.www.example.com/en/": (
        "É.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://wwwexample.com/en/": ("wwwexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
    "http://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
    "http://a.net/es": ("a.net", "/es", None, None),
    "x://a.org?to=http://b.net/es/": ("a.org", "", None, None),
    f"x://{'a.' * 200_000}net/es/": (
        f"{'a.' * 200_000}net",
        "/es/",
        "net/es/",
        "block",
    ),
}


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = spark.createDataFrame(list(enumerate(URL_CASES)), PAGE_SCHEMA)
    results = apply_site_list(pages_df, build_site_list(spark, SITE_RULES)).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == URL_CASES


@pytest.mark.parametrize("long_urls", [0, 12])
def test_mined_rules_match_brute_force(spark, many_partitions, long_urls):
    rng = random.Random(0)
    letters = "abcdefghijklmnopqr"
    baskets = [set(rng.sample(letters[:7], 3)) for _ in range(400 - long_urls)]
    baskets += [set(rng.sample(letters, MAX_TREE_TOKENS + 4)) for _ in range(long_urls)]
    labels = [
        {"a", "b"} <= basket or "g" in basket and rng.random() < 0.95
        for basket in baskets
    ]
    confident_rules, frequent_itemsets = {}, [()]
    for prefix in frequent_itemsets:
        for tokens in (
            (*prefix, letter) for letter in letters if (letter,) > prefix[-1:]
        ):
            matched = [
                label
                for basket, label in zip(baskets, labels)
                if basket.issuperset(tokens)
            ]
            if sum(matched) >= 8:
                frequent_itemsets.append(tokens)
                if sum(matched) / len(matched) >= 0.9:
                    confident_rules[tokens] = pytest.approx(
                        (sum(matched) / 400, sum(matched) / len(matched))
                    )
    expected = {
        tokens: metrics
        for tokens, metrics in confident_rules.items()
        if not any(
            confident_rules.keys() & combinations(tokens, n) for n in range(len(tokens))
        )
    }

    urls = [f"x:///{n}/{'/'.join(basket)}" for n, basket in enumerate(baskets)]
    labelled_df = spark.createDataFrame(
        [*zip(urls, labels), (None, True), ("x:///a", None)] * 2, LABEL_SCHEMA
    )
    rules = mine_token_rules(
        labelled_df, min_support=0.02, min_confidence=0.9
    ).collect()
    assert {
        tuple(t[-1] for t in r.tokens): (r.support, r.confidence) for r in rules
    } == expected
    assert {("a", "b"), ("g",)} <= expected.keys()


@pytest.mark.parametrize("padding", [0, 40])
def test_mines_five_token_rule(spark, padding):
    shared_tokens = ["x" * (n + 1) for n in range(padding)]
    cases = [("abcde", True), *((tokens, False) for tokens in combinations("abcde", 4))]
    labelled = [
        (f"x:///{n}/{'/'.join([*tokens, *shared_tokens])}", blocked)
        for tokens, blocked in cases
        for n in range(3)
    ]
    (rule,) = mine_token_rules(spark.createDataFrame(labelled, LABEL_SCHEMA)).collect()
    assert (rule.tokens, rule.confidence) == ([f"path:{token}" for token in "abcde"], 1)


def test_rule_confidence_counts_all_tokens_of_long_allowed_urls(spark):
    long_path = "/".join("abcdefghijklmnopqrst"[: MAX_TREE_TOKENS + 2])
    cases = [
        ("offer", True, 5),
        (long_path, True, 10),
        (f"{long_path}/offer", False, 10),
    ]
    labelled = [
        (f"x:///{path}/{n}", blocked)
        for path, blocked, count in cases
        for n in range(count)
    ]
    assert (
        mine_token_rules(spark.createDataFrame(labelled, LABEL_SCHEMA)).collect() == []
    )


def test_blocks_token_combination_but_not_individual_tokens(spark):
    long_path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    paths = {
        "free/money": True,
        "free/software": False,
        "money/news": False,
        long_path: True,
    }
    labelled = [
        (f"http://site.org/{path}/{n}", blocked)
        for path, blocked in paths.items()
        for n in range(5)
    ]
    expected = [
        (1, "http://new.org/money-for-FREE", "block"),
        (1, "http://new.org/money-for-FREE", "block"),
        (1, "http://new.org/free", "allow"),
        (2, "http://listed.com/free/money", "allow"),
        (3, None, "allow"),
        (None, f"http://new.org/{long_path}", "block"),
    ]
    pages_df = spark.createDataFrame(
        [row[:2] for row in expected], PAGE_SCHEMA
    ).withColumn("verdict", F.lit(0))
    verdicts_df = filter_urls(
        pages_df,
        build_site_list(spark, SITE_RULES),
        spark.createDataFrame(labelled, LABEL_SCHEMA),
    )
    actual = verdicts_df.select("page_id", "url", "verdict").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_blocks_tokens_cooccurring_with_spam_words_without_labels(spark):
    urls = [f"http://lucky-casino{n}.com/" for n in range(30)] + ["http://lucky.org/"]
    urls += [f"http://news{n}.{tld}/" for n in range(5) for tld in ("com", "org")]
    pages_df = spark.createDataFrame(list(enumerate(urls)), PAGE_SCHEMA)
    blocked_df = filter_urls(pages_df, build_site_list(spark, SITE_RULES)).where(
        "verdict = 'block'"
    )
    assert blocked_df.select("host", "token_rule").collect() == [
        ("lucky.org", "host:lucky")
    ]


def test_blocks_rare_spam_host_despite_class_imbalance(spark):
    urls = [f"http://casino.org/{n}" for n in range(3)] + ["http://poker.org/"]
    urls += [f"http://news.org/{n}" for n in range(5000)]
    pages_df = spark.createDataFrame(list(enumerate(urls)), PAGE_SCHEMA)

    def get_blocked_ids(**mining_options):
        verdicts_df = filter_urls(
            pages_df, build_site_list(spark, SITE_RULES), **mining_options
        )
        return sorted(
            row.page_id for row in verdicts_df.where("verdict = 'block'").collect()
        )

    assert get_blocked_ids() == [0, 1, 2, 3]
    labelled_df = pages_df.select("url", (F.col("page_id") < 4).alias("blocked"))
    assert get_blocked_ids(labelled=labelled_df) == [0, 1, 2]
    assert get_blocked_ids(labelled=labelled_df, min_urls=1) == [0, 1, 2, 3]


def test_filter_urls_handles_empty_input(spark):
    assert (
        filter_urls(
            spark.createDataFrame([], PAGE_SCHEMA), build_site_list(spark, [])
        ).collect()
        == []
    )


def test_classifies_all_sample_pages_without_python_udfs(
    spark, sample_dir, sample_rows, capsys
):
    verdicts_df = url_verdicts(spark, sample_dir)
    verdicts_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
    rows = verdicts_df.collect()
    verdict_by_rule = {host + path: verdict for verdict, host, path in SITE_RULES}
    assert len(rows) == len(sample_rows("pages"))
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, "block" if row.token_rule else "allow")
        for row in rows
    )
    assert any(row.token_rule for row in rows)
