"""Match URLs against any number of allow and block rules using only built-in Spark functions.

Testing every rule against every URL would be a cross join. Instead, each rule is indexed by one
literal token that a matching URL must contain, whichever is rarest in the corpus. Joining on URL
tokens yields candidate rules, and only their regular expressions are evaluated.

A rule has a ``kind``, its text in ``rule``, and a ``verdict`` of ``allow`` or ``block``:

- A ``site`` rule such as ``example.com/de/`` matches that host and its subdomains by path prefix.
  Site rules take precedence over patterns. The longest rule wins, and ``block`` wins ties.
- A ``pattern`` such as ``free*bets`` matches case-insensitively anywhere in the host, path and
  query, but must start and end on token boundaries. ``*`` is a wildcard, and a leading or trailing
  ``|`` anchors the pattern. Among patterns, an ``allow`` is an exception that overrides any block.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.llm.rows import pack_columns, unpack_columns
from repairlens.llm.urls import ascii_lower, extract_host, extract_path, extract_query
from repairlens.operators.frames import evaluate_once, literal_table
from repairlens.operators.joins import lookup, join_small_summary
from repairlens.operators.skew import find_hot_keys

ALLOW, BLOCK = "allow", "block"

# Gambling; pharmacy and loan spam; adult content; ads and link spam; piracy and executables.
BLOCKED_PATTERNS = (
    *("casino", "casinos", "poker", "jackpot", "betting", "bets", "free-spins"),
    *("pills", "viagra", "cialis", "payday-loan*"),
    *("adult", "porn", "xxx", "escorts"),
    *("ads", "adserver", "click-tracker", "spam", "link-farm"),
    *("warez", "keygen", ".exe|", ".apk|"),
)

_TOKEN = "[a-z0-9]+"
# A token next to a wildcard may match only part of a URL token, so it cannot be a join key.
_WHOLE_TOKEN = r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"
# Added to every URL's tokens and used as the index key for rules that have no whole token.
_CATCH_ALL_TOKEN = ""


def build_rule_table(
    spark: SparkSession,
    sites: Mapping[str, str],
    blocked_patterns: Iterable[str] = BLOCKED_PATTERNS,
) -> DataFrame:
    """Build a small rule table from per-site verdicts and blocked patterns."""
    rules = [("site", site, verdict) for site, verdict in sites.items()]
    rules += [("pattern", pattern, BLOCK) for pattern in blocked_patterns]
    return literal_table(
        spark, [dict(zip(("kind", "rule", "verdict"), rule)) for rule in rules]
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _site_regex(rule: Column) -> Column:
    host = F.substring_index(rule, "/", 1)
    path = F.regexp_extract(rule, "(?s)/.*", 0)
    suffix = F.when(path == "", "(?![^/?])").otherwise(_escape_regex(path))
    return F.concat(F.lit(r"\A(?:[^/?]*\.)?"), _escape_regex(ascii_lower(host)), suffix)


def _pattern_regex(rule: Column) -> Column:
    """Convert a wildcard pattern to a regex, using atomic groups to limit backtracking."""
    prefix = F.when(rule.startswith("|"), r"\A")
    prefix = prefix.when(rule.rlike(r"\A\p{Alnum}"), r"(?<!\p{Alnum})")
    suffix = F.when(rule.endswith("|"), r"\z").when(
        rule.rlike(r"\p{Alnum}\z"), r"(?!\p{Alnum})"
    )
    body = _escape_regex(F.regexp_replace(rule, r"\A\||\|\z", ""))
    segments = F.replace(body, F.lit(r"\*"), F.lit(")(?>.*?"))
    return F.concat_ws("", F.lit("(?is)(?>"), prefix, segments, suffix, F.lit(")"))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to a ``regex``, its whole ``tokens`` and a ``ruling`` sortable by precedence."""
    rule = F.col("rule")
    verdict = F.col("verdict")
    is_site = F.col("kind") == "site"
    valid_rules = rules.where(
        (rule != "") & verdict.isin(ALLOW, BLOCK) & F.isnotnull("kind")
    )
    index_text = F.when(
        is_site & rule.contains("/"), F.concat(rule, F.lit("*"))
    ).otherwise(rule)
    tokens = F.regexp_extract_all(ascii_lower(index_text), F.lit(_WHOLE_TOKEN), 0)
    is_exception = (~is_site & (verdict == ALLOW)).alias("is_exception")
    precedence = is_site.alias("is_site"), is_exception, F.length(rule).alias("length")
    return valid_rules.select(
        F.when(is_site, _site_regex(rule))
        .otherwise(_pattern_regex(rule))
        .alias("regex"),
        F.struct(*precedence, verdict, rule).alias("ruling"),
        F.when(F.size(tokens) > 0, tokens)
        .otherwise(F.array(F.lit(_CATCH_ALL_TOKEN)))
        .alias("tokens"),
    )


def _explode_tokens(addresses: DataFrame) -> DataFrame:
    tokens = F.array_distinct(
        F.regexp_extract_all(ascii_lower("address"), F.lit(_TOKEN), 0)
    )
    return addresses.select(
        "address", F.explode(F.array_append(tokens, _CATCH_ALL_TOKEN)).alias("token")
    )


def build_rule_index(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Index each rule by its rarest ``token``: the one found in the fewest ``address`` rows."""
    rule_tokens = _compile_rules(rules).select(
        "regex", "ruling", F.explode("tokens").alias("token")
    )
    distinct_tokens = rule_tokens.select("token").distinct()
    occurrences = join_small_summary(
        _explode_tokens(addresses), distinct_tokens, ["token"], "left_semi"
    )
    counts_df = lookup(
        rule_tokens,
        occurrences.groupBy("token").count(),
        ["token"],
        find_hot_keys(rule_tokens, ["token"]),
    )
    rarest_token = F.min(F.struct(F.zeroifnull("count"), "token"))["token"]
    return counts_df.groupBy("regex", "ruling").agg(rarest_token.alias("token"))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, winning site ``rule`` or ``pattern``, and ``verdict``.

    Existing columns with these names are replaced, and the row count is preserved. URLs that match
    no rule get the default verdict. So do null URLs and URLs without ``://``, whose host and path
    are empty. Duplicate rules count once. Rules with a null field, empty text or an unknown
    verdict are ignored.
    """
    address = F.concat(extract_host("url"), extract_path("url"), extract_query("url"))
    addresses = pages.select(evaluate_once(address=address)).where(
        F.col("address") != ""
    )
    rule_index = build_rule_index(addresses, rules)
    candidates = join_small_summary(_explode_tokens(addresses), rule_index, ["token"])
    matches = candidates.where(F.regexp_like("address", "regex"))
    best_matches = matches.groupBy("address").agg(F.max("ruling").alias("ruling"))
    hot = find_hot_keys(pages.select(address.alias("address")), ["address"])
    ruling = F.col("ruling")
    return unpack_columns(
        lookup(
            pack_columns(pages, address=address), best_matches, ["address"], hot
        ).select(
            "row",
            extract_host("row.url").alias("host"),
            extract_path("row.url").alias("path"),
            F.when(ruling["is_site"], ruling["rule"]).alias("rule"),
            F.coalesce(ruling["verdict"], F.lit(default)).alias("verdict"),
            F.when(~ruling["is_site"], ruling["rule"]).alias("pattern"),
        )
    )
