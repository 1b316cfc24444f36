"""The token index finds every matching URL rule. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from civicmill.llm.queries import URL_RULES
from civicmill.llm.url_rules import (
    ALLOW,
    BLOCK,
    index_rules,
    apply_url_rules,
    create_rules_df,
)
from tests.llm.corpus import colliding_columns_preserved, with_colliding_columns
from tests.rows import collect_multiset, make_df, collect_as_dict


def pages(spark, urls):
    return make_df(spark, "page_id long, url string", enumerate(urls))


def test_hosts_paths_and_verdicts_match_known_examples(spark):
    expected = {
        "https://Blog.EXAMPLE.org/en/12?x=/es/": (
            "blog.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org": ("example.org", "", None, ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://example.org.net/es/": ("example.org.net", "/es/", None, ALLOW),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
        "x://com/de/\n#top": ("com", "/de/\n", "com/de/", BLOCK),
        "http://É.net/a.com/de/?u=http://b.com/de/": (
            "É.net",
            "/a.com/de/",
            None,
            ALLOW,
        ),
        "http://a.com/de/"
        + "x/" * 50_000: ("a.com", "/de/" + "x/" * 50_000, "com/de/", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    result_df = apply_url_rules(
        pages(spark, expected), create_rules_df(spark, URL_RULES)
    )
    assert (
        collect_as_dict(result_df, "url", "host", "path", "rule", "verdict") == expected
    )


def matches_url_rule(rule, host, path):
    def matches_wildcard(pattern, text):
        return re.fullmatch(".*".join(map(re.escape, pattern.split("*"))), text)

    host_pattern, slash, path_pattern = rule.removesuffix("$").partition("/")
    host_pattern = host_pattern.lower() or "*"
    path_pattern = slash + path_pattern + ("" if rule.endswith("$") else "*")
    return (
        matches_wildcard(host_pattern, host)
        or matches_wildcard(f"*.{host_pattern}", host)
    ) and matches_wildcard(path_pattern, path)


def test_indexed_lookup_matches_brute_force_reference(spark):
    rng = random.Random(1)

    def join_random_parts(parts, separator, min_parts):
        return separator.join(rng.choices(parts, k=rng.randint(min_parts, 3)))

    labels = ["a", "ab", "b-a", "c"]
    segments = ["x", "xy", "y.js", "(a+", "X"]
    urls = [
        (
            join_random_parts(labels, ".", 1),
            rng.choice(["", "/" + join_random_parts(segments, "/", 0)]),
        )
        for _ in range(600)
    ]
    rule_patterns = (
        join_random_parts([*labels, "*", "A*"], ".", 0)
        + rng.choice(["", "/" + join_random_parts([*segments, "*", "*y"], "/", 0)])
        + suffix
        for suffix in rng.choices(["", "", "$"], k=150)
    )
    rules = {
        rule: rng.choice([ALLOW, BLOCK]) for rule in rule_patterns if rule.strip("*$")
    }
    result_df = apply_url_rules(
        pages(spark, [f"http://{host}{path}" for host, path in urls]),
        create_rules_df(spark, rules),
    )
    ranked_rules = sorted(
        rules, key=lambda rule: (len(rule), rules[rule] == BLOCK, rule), reverse=True
    )
    expected = {
        page_id: next(
            (rule for rule in ranked_rules if matches_url_rule(rule, *url)), None
        )
        for page_id, url in enumerate(urls)
    }
    assert (
        collect_as_dict(result_df, "page_id", "rule") == expected
        and len(set(expected.values())) > 20
    )


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    urls = [
        "http://shop.example.com/cart/1",
        *["http://www.example.com/cart/2", "http://other.com/"] * 5,
    ]
    expected_tokens = {
        "shop.example.com/cart/": "shop",
        "example.com/adverts": "example",
        "com/adverts/": "adverts",
        "*ad*": "",
    }
    index_df = index_rules(
        create_rules_df(spark, dict.fromkeys(expected_tokens, BLOCK)),
        pages(spark, urls),
    )
    assert collect_as_dict(index_df, "rule", "token") == expected_tokens


def test_handles_duplicates_ties_nulls_and_column_collisions(spark):
    rule_rows = [
        ("a.org/", ALLOW),
        ("a.org/", BLOCK),
        ("a.org/", BLOCK),
        (None, ALLOW),
        ("", ALLOW),
        ("b.org", None),
    ]
    rules_df = with_colliding_columns(
        make_df(spark, "rule string, verdict string", rule_rows)
    )
    page_rows = [
        (1, "x://a.org/"),
        (1, "x://a.org/"),
        (1, "x://b.org/"),
        (None, "x://a.org/"),
    ]
    pages_df = with_colliding_columns(
        make_df(spark, "page_id long, url string", page_rows)
    ).selectExpr("*", "0 AS Verdict")
    result_df = apply_url_rules(pages_df, rules_df, default="review")
    assert collect_multiset(result_df, "page_id", "verdict") == Counter(
        [(1, BLOCK), (1, BLOCK), (1, "review"), (None, BLOCK)]
    )
    assert colliding_columns_preserved(result_df)


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        pages(spark, []), create_rules_df(spark, URL_RULES)
    ).isEmpty()
    assert collect_multiset(
        apply_url_rules(pages(spark, ["x://org/"]), create_rules_df(spark, {})),
        "rule",
        "verdict",
    ) == {(None, ALLOW): 1}
