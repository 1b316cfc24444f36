"""URL allowlist and blocklist matching, with a per-URL cost that is nearly independent of the number of rules.

Each rule is indexed by one token that every matching URL must contain, choosing the token found in the fewest URLs.
URLs are joined to this inverted index on their tokens, and only the candidate rules' regexes are evaluated.

A rule has the form ``host/path``. It matches that host and all its subdomains if the URL's path starts with the
rule's path. ``*`` matches any characters (except a slash in the host), and a trailing ``$`` anchors the end of the
path. A rule without a host matches every host, and one without a slash matches every path. Host matching is
case-insensitive for A-Z; path matching is case-sensitive.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    explode_outer,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from civicmill.llm.frames import nest_columns, unnest_columns
from civicmill.operators.joins import join_lookup
from civicmill.runtime.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Duplicates of a URL are salted across at most this many groups to limit skew. Unique URLs incur no extra cost.
SALTS = 4096

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# Exclude rule tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Added to every URL so that rules without a whole token are still evaluated.
_CATCH_ALL_TOKEN = ""


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Return the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    return _lower_ascii(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def extract_path(url: Column | str) -> Column:
    """Return the text after the host up to ``?`` or ``#``. Empty if absent."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def create_rules_df(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build the rules DataFrame for `apply_url_rules` from a small mapping. Read large rule sets from files instead."""
    rule_map = create_map(
        *(lit(text) for pair in verdicts.items() for text in pair)
    ).cast("map<string,string>")
    return spark.range(1, numPartitions=1).select(
        explode(rule_map).alias("rule", "verdict")
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each valid rule to a regex over host and path, returning one row per candidate index token."""
    is_end_anchored = col("rule").endswith("$")
    body = regexp_replace("rule", r"\$\z", "")
    host = coalesce(
        nullif(_lower_ascii(substring_index(body, "/", 1)), lit("")), lit("*")
    )
    path = regexp_extract(body, "(?s)/.*", 0)
    regex_suffix = (
        when(is_end_anchored, r"\z").when(path == "", r"(?:/|\z)").otherwise("")
    )
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        _wildcard_to_regex(path, ".*"),
        regex_suffix,
    )
    expanded_pattern = concat(
        host, path, when(is_end_anchored | (path == ""), "").otherwise("*")
    )
    tokens = array_distinct(regexp_extract_all(expanded_pattern, lit(_WHOLE_TOKEN), 0))
    valid_rules = rules.filter((length("rule") > 0) & col("verdict").isin(ALLOW, BLOCK))
    rule_tokens = valid_rules.select(
        "rule", "verdict", regex.alias("regex"), explode_outer(tokens).alias("token")
    )
    return rule_tokens.fillna({"token": _CATCH_ALL_TOKEN})


def _explode_tokens(targets: DataFrame) -> DataFrame:
    tokens = array_distinct(regexp_extract_all("target", lit(_TOKEN), 0))
    return targets.withColumn("token", explode(array_append(tokens, _CATCH_ALL_TOKEN)))


def index_rules(
    rules: DataFrame, pages: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Return one row per rule: ``rule``, ``verdict``, ``regex`` and its least frequent ``token`` among the URLs."""
    rule_tokens = _compile_rules(rules)
    targets = pages.select(
        concat(extract_host(url_column), extract_path(url_column)).alias("target")
    )
    matched_tokens = join_lookup(
        _explode_tokens(targets),
        rule_tokens.select("token").distinct(),
        "token",
        "semi",
    )
    rule_token_counts = join_lookup(
        rule_tokens, matched_tokens.groupBy("token").count(), "token"
    )
    sort_key = struct(zeroifnull("count"), -length("token"), "token")
    return materialize(
        rule_token_counts.groupBy("rule", "verdict", "regex").agg(
            F.min(sort_key)["token"].alias("token")
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add each page's ``host``, ``path``, highest-precedence matching ``rule`` and ``verdict``.

    ``rules`` has the columns ``rule`` and ``verdict`` (allow or block). The longest matching rule takes precedence.
    Ties go to block rules, then to the lexicographically last rule. If no rule matches, the rule is null and the
    verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Rules that are null, empty or have another
    verdict are ignored, and duplicate rules count once. Each input row produces one output row, regardless of its id.
    """
    rule_index = index_rules(rules, pages, url_column)
    parsed = nest_columns(
        pages,
        host=extract_host(url_column),
        path=extract_path(url_column),
        salt=pmod(F.hash(id_column), SALTS),
    )
    parsed = parsed.withColumn("target", concat("host", "path"))
    candidates = join_lookup(
        _explode_tokens(parsed.select("target", "salt")), rule_index, "token", "inner"
    )
    precedence = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    best_matches = (
        candidates.filter(regexp_like("target", "regex"))
        .groupBy("target", "salt")
        .agg(F.max(precedence).alias("winner"))
    )
    return unnest_columns(
        parsed.join(best_matches, ["target", "salt"], "left"),
        "host",
        "path",
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default)),
    )
