"""URL allowlist and blocklist matching for any number of pattern rules, implemented entirely in Spark SQL.

A rule can only match a URL that contains all of the rule's literal *tokens* (runs of ASCII letters and digits).
Each rule is therefore indexed by a single token: the one that occurs in the fewest URLs. An equi-join of URL tokens
to this inverted index yields the candidate rules, and only their regular expressions are evaluated.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import lower_ascii, pack_row, unpack_row
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import materialize

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN = "[A-Za-z0-9]+"
# Exclude runs adjacent to a wildcard, which may match only part of a URL token.
_LITERAL_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])"
_TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Added to every URL, so a rule with no literal token is a candidate for all URLs.
_WILDCARD_TOKEN = ""


class Rule(NamedTuple):
    """A rule matching URLs whose host or a parent domain is ``host``, and whose path and query start with ``path``.

    In both patterns, ``*`` matches any characters and ``^`` matches a token boundary. Host matching ignores ASCII
    case. If several rules match, precedence goes to the highest ``priority``, then the longest rule, then ``block``.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0


# Hostname keywords that indicate gambling, adult, drug-selling, advertising and spam sites.
BLOCKED_HOST_WORDS = "casino poker bets betting porn xxx viagra adserver spam".split()
# These also occur in harmless hostnames (e.g. an adult education centre), so they must match a whole DNS label.
BLOCKED_HOST_LABELS = ["adult", "pills", "ads"]
# Paths of sign-in forms, shopping carts and admin pages, which contain no prose.
BLOCKED_PATHS = [
    "/login^",
    "/signin^",
    "/cart^",
    "/checkout^",
    "/wp-admin^",
    "/wp-login^",
]

DEFAULT_BLOCKLIST = (
    *(Rule("block", f"*^{word}^*") for word in BLOCKED_HOST_WORDS),
    *(Rule("block", f"{label}.*") for label in BLOCKED_HOST_LABELS),
    *(Rule("block", "*", path) for path in BLOCKED_PATHS),
)


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert a short list of rules to the DataFrame that ``apply_url_rules`` expects."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_structs.cast(
        "array<struct<verdict string, host string, path string, priority int>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, plus the winning ``rule``, its ``priority`` and ``verdict``.

    The host follows the first ``://``. A URL that is null or has no ``://`` has an empty host and path. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Addresses are deduplicated before matching. Long
    addresses are not truncated, and each candidate rule takes time proportional to the address length.

    Args:
        rules: A DataFrame of any size with the fields of ``Rule``. Rules with a null in any field are ignored.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    parsed = pack_row(pages, host=lower_ascii(host), path=path, query=query)
    parsed = parsed.withColumn("address", F.concat("host", "path", "query"))

    addresses = materialize(parsed.select("address").distinct())
    tokens = addresses.withColumn("token", F.explode(_tokens(F.col("address"), _TOKEN)))
    candidates = skew_aware_join(tokens, index_rules(rules, tokens), "token")
    # Sort by pattern, because Spark recompiles the regex whenever it differs from the previous row's.
    candidates = candidates.sortWithinPartitions("pattern")
    precedence = F.struct(
        "priority", F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
    )
    # Use a generator because, unlike a filter, it is not pushed down below the sort.
    rule_match = F.explode(
        F.when(F.regexp_like("address", "pattern"), F.array(precedence))
    ).alias("fit")
    matches = (
        materialize(candidates.select("address", rule_match))
        .groupBy("address")
        .agg(F.max("fit").alias("fit"))
    )

    result = skew_aware_join(parsed, materialize(matches), "address", "left")
    verdict = F.coalesce("fit.verdict", F.lit(default)).alias("verdict")
    result = result.select("row", "host", "path", "fit.rule", "fit.priority", verdict)
    return unpack_row(result, *result.columns[1:])


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Index each ``rule`` and its regex ``pattern`` by the rule's literal ``token`` that is rarest in ``tokens``."""
    host = lower_ascii(F.col("host"))
    path = F.col("path")
    template = r"(?s)\A(?>(?:[^/?]*?\.)??%s(?=[/?]|\z))(?>%s)"
    rule_tokens = rules.dropna(subset=list(Rule._fields)).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        "priority",
        F.format_string(
            template, _pattern_to_regex(host, "[^/?]"), _pattern_to_regex(path, ".")
        ).alias("pattern"),
        F.explode(
            _tokens(F.concat(host, F.lit(" "), path, F.lit("*")), _LITERAL_TOKEN)
        ).alias("token"),
    )
    rule_tokens = materialize(rule_tokens)
    vocab = materialize(rule_tokens.select("token").distinct())
    counts = materialize(
        skew_aware_join(tokens.select("token"), vocab, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(
        F.col("token") == _WILDCARD_TOKEN,
        F.zeroifnull("count"),
        -F.length("token"),
        "token",
    )
    by_rule = skew_aware_join(rule_tokens, counts, "token", "left").groupBy(
        "rule", "verdict", "priority", "pattern"
    )
    return materialize(by_rule.agg(F.min(sort_key)["token"].alias("token")))


def _tokens(text: Column, pattern: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(text, F.lit(pattern), 0), F.array(F.lit(_WILDCARD_TOKEN))
    )


def _pattern_to_regex(pattern: Column, wildcard_class: str) -> Column:
    """Convert a rule pattern to the body of an atomic group. Each wildcard closes the group and opens a new one.

    The earliest match after a wildcard is always the best one, so no backtracking to later positions is needed.
    """
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return F.replace(
        F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY)),
        F.lit("*"),
        F.lit(f")(?>{wildcard_class}*?"),
    )
