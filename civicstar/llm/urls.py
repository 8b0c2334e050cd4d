"""Judge URLs by pattern rules without running every rule on every URL.

A rule is a regular expression together with the literal tokens that any URL it fits must hold.
The rule is indexed by the token that fewest URLs hold. A URL's own tokens fetch the rules
indexed by them, and only those run their expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm.shared import broadcast_if_small, stored
from civicstar.sources.tables import table_path

RULE_SCHEMA = "name string, pattern string, tokens array<string>, verdict string, rank int"


class Rule(NamedTuple):
    """``pattern`` is searched in the host and path; of the rules that fit, the highest rank wins."""

    name: str | None
    pattern: str
    tokens: Sequence[str]
    verdict: str
    rank: int


def tokens_of(text: str) -> list[str]:
    return [t for t in re.split("[^a-z0-9]+", text.lower()) if t]


def prefix_rule(prefix: str, verdict: str) -> Rule:
    """A rule like ``example.com/en/``: that host and all its subdomains, paths that start so."""
    host, _, path = prefix.partition("/")
    # A path may end inside a token, so only whole ones (before a separator) are sure to occur.
    whole = re.sub("[A-Za-z0-9]+$", "", path)
    return Rule(prefix, rf"^([^/]*\.)?{re.escape(host)}{re.escape('/' + path)}", tokens_of(host) + tokens_of(whole), verdict, len(prefix))


def host_word_rules(words: Sequence[str], verdict: str = "block") -> list[Rule]:
    """Rules without a name for hosts that hold a word as a whole token; any prefix rule outranks them."""
    return [Rule(None, rf"^([^/]*[^a-z0-9/])?{re.escape(w)}([^a-z0-9]|$)", tokens_of(w), verdict, 0) for w in words]


def path_part_rules(parts: Sequence[str], verdict: str = "block") -> list[Rule]:
    """Rules without a name for paths that hold a part between slashes."""
    return [Rule(None, rf"(?i)^[^/]*/(.*/)?{re.escape(p)}(/|$)", tokens_of(p), verdict, 0) for p in parts]


def ending_rules(endings: Sequence[str], verdict: str = "block") -> list[Rule]:
    """Rules without a name for paths that end like a file of a kind."""
    return [Rule(None, rf"(?i)^[^/]*/.*\.{re.escape(e)}$", tokens_of(e), verdict, 0) for e in endings]


SITE_RULES = [
    prefix_rule("com/", "allow"),
    prefix_rule("example.com/en/", "block"),
    prefix_rule("www.example.com/en/", "allow"),
    prefix_rule("net/es/", "block"),
    prefix_rule("net/fr/", "block"),
]
# Words in the names of hosts whose pages are no text to learn from, by the kind of site.
UNWANTED_HOST_WORDS = {
    "gambling": ["bet", "bets", "betting", "bingo", "blackjack", "casino", "casinos", "gambling", "jackpot", "lottery", "poker", "roulette", "slots"],
    "adult": ["adult", "camgirls", "erotic", "escort", "escorts", "hentai", "milf", "nude", "nudes", "porn", "porno", "sex", "xxx"],
    "medicine by mail": ["cialis", "levitra", "pills", "tramadol", "viagra"],
    "advertising": ["ads", "adserver", "adservice", "banners", "clicks", "popads", "tracker"],
    "link farms": ["backlinks", "linkfarm", "parked", "seo", "spam"],
    "copied goods": ["cracked", "keygen", "replica", "torrent", "torrents", "warez"],
    "quick money": ["payday", "getrich"],
}
# Parts of paths that lead to forms and lists made by machines, and endings of files without text.
UNWANTED_PATH_PARTS = ["addtocart", "captcha", "cart", "cgi-bin", "checkout", "login", "logout", "signin", "signup", "wp-admin", "wp-login.php"]
UNWANTED_ENDINGS = ["apk", "avi", "css", "dmg", "exe", "gif", "gz", "ico", "iso", "jpeg", "jpg", "js", "mp3", "mp4", "png", "rar", "svg", "webp", "woff", "zip"]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: Column) -> Column:
    lower = F.translate(address, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.array_remove(F.split(lower, "[^a-z0-9]+"), ""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] | DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on every URL: the id, ``host``, ``path``, ``rule`` (its name) and ``verdict``.

    One row per input row. A null URL, or one without ``://``, has an empty host and path and gets
    ``default``, as does a URL that no rule fits (its ``rule`` is null). Among rules of equal rank
    the last by name wins. Other columns of ``pages`` are ignored.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame([tuple(r) for r in rules], RULE_SCHEMA)
    url = F.col(url_col)
    addresses = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    found = addresses.select("id", "host", "path", F.posexplode_outer(_tokens(F.concat("host", "path"))).alias("place", "token"))

    literals = rules.select("*", F.explode(F.array_distinct("tokens")).alias("token"))
    wanted = broadcast_if_small(literals.select("token").distinct())
    holding = found.join(wanted, "token", "left_semi").groupBy("token").agg(F.count("*").alias("urls"))
    # Ties go to the first token, so that the index is the same in every run.
    indexed = stored(
        literals.join(holding, "token", "left")
        .groupBy("name", "pattern", "verdict", "rank")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "token"))["token"].alias("rule_token")),
        "url-rules",
    )
    by_token = indexed.groupBy("rule_token").agg(F.collect_list(F.struct("rank", "name", "verdict", "pattern")).alias("rules"))
    fetched = found.join(broadcast_if_small(by_token), F.col("token") == F.col("rule_token"), "left")
    address = F.concat("host", "path")
    fitting = F.filter("rules", lambda rule: F.regexp_like(address, rule["pattern"]))
    return (
        fetched.withColumn("best", F.array_max(fitting))
        .groupBy("id", "host", "path")
        # Rows that repeat an id and address are judged together and returned as often as they occur.
        .agg(F.max("best").alias("best"), F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("rows"))
        .select("id", "host", "path", "best", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
        .select(
            F.col("id").alias(id_col), "host", "path",
            F.col("best.name").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def standard_rules() -> list[Rule]:
    """The site rules and, below them, the rules on unwanted hosts, paths and files."""
    host_words = [word for words in UNWANTED_HOST_WORDS.values() for word in words]
    return [*SITE_RULES, *host_word_rules(host_words), *path_part_rules(UNWANTED_PATH_PARTS), *ending_rules(UNWANTED_ENDINGS)]


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every url of the ``pages`` table by the standard rules."""
    return judge_urls(spark.read.parquet(table_path(folder, "pages")), standard_rules())
