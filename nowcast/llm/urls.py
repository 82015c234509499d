"""Judge URLs by pattern rules that are indexed by their rarest literal token.

A URL fetches only the rules filed under one of its own tokens, and only those run their
regular expression. Which token a rule is filed under follows from counts over all URLs.

Defined results: a null URL or one without ``://`` has an empty host and path and is allowed
unless a rule fits that; repeated rows give repeated rows; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.llm.url_rules import HOSTS, PATHS


@dataclass(frozen=True)
class Rule:
    """A verdict for addresses (host and path together) that a regular expression finds.

    ``tokens`` are runs of letters and digits that stand whole in every address it can find.
    """

    name: str
    pattern: str
    verdict: str
    tokens: tuple[str, ...]
    listed: bool = False


def listed_rule(verdict: str, address: str) -> Rule:
    """A rule for a host with its subdomains and every path that starts like the address's."""
    host, slash, path = address.partition("/")
    whole = re.findall(r"[a-z0-9]+(?![a-z0-9]|$)", f"{host}{slash}{path}".lower())
    return Rule(address, rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", verdict, tuple(whole), listed=True)


def host_word_rule(words: str, beside: str = "") -> Rule:
    """Block hosts that hold some words, joined by hyphens, as a whole part of a label.

    If ``beside`` lists words, the address must hold one of them too.
    """
    other = rf"(?=.*(?<![a-z0-9])({'|'.join(beside.split())})(?![a-z0-9]))" if beside else ""
    return Rule(words, rf"(?is)^{other}([^/]*[.-])?{re.escape(words)}[.-][^/]*(/|$)", "block", tuple(words.split("-")))


def path_word_rule(words: str) -> Rule:
    """Block paths that hold some words, joined by hyphens, as a whole part of a segment."""
    return Rule(f"/{words}", rf"(?is)^[^/]*/(.*[/_.-])?{re.escape(words)}([/_.-]|$)", "block", tuple(words.split("-")))


#: Hosts and paths with a fixed verdict; the longest that fits decides.
LISTED = [
    listed_rule("allow", "org/"),
    listed_rule("block", "example.org/es/"),
    listed_rule("block", "example.org/en/1"),
    listed_rule("allow", "com/fr/"),
    listed_rule("block", "com/de/"),
]
#: Words in addresses of advertising, gambling, adult and spam sites.
HOST_WORDS = [host_word_rule(words, beside) for words, beside in HOSTS]
PATH_WORDS = [path_word_rule(words) for words in PATHS]


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1)).otherwise("")
    host = F.substring_index(rest, "/", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.substr(rest, F.length(host) + 1)


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+"))


def index_rules(addresses: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rules, each with the token of its own that the fewest of all ``addresses`` hold."""
    spark = addresses.sparkSession
    table = spark.createDataFrame(pa.Table.from_pylist([
        {"rule": r.name, "pattern": r.pattern, "verdict": r.verdict, "listed": r.listed, "token": token}
        for r in rules for token in r.tokens
    ]))
    held = addresses.select(F.explode(_tokens(F.col("address"))).alias("token"))
    counts = held.join(table.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    return (
        table.join(counts, "token", "left")
        .groupBy("rule", "pattern", "verdict", "listed")
        .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    )


def judge(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, deciding listed rule, matching pattern rule and verdict of every row.

    Each distinct address is judged once, so a hot address costs one row.
    """
    host, path = address_parts(F.coalesce(F.col(url_col), F.lit("")))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    addresses = parts.select(F.concat("host", "path").alias("address")).distinct()
    fitting = (
        addresses.select("address", F.explode(_tokens(F.col("address"))).alias("token"))
        .join(index_rules(addresses, rules), "token")
        .where(F.expr("address rlike pattern"))
    )
    best = F.struct(F.length("rule"), "rule", "verdict")
    verdicts = fitting.groupBy("address").agg(
        F.max(F.when(F.col("listed"), best)).alias("listed"), F.max(F.when(~F.col("listed"), best)).alias("pattern")
    )
    return parts.withColumn("address", F.concat("host", "path")).join(verdicts, "address", "left").select(
        "page_id", "host", "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "pattern.verdict", F.lit("allow")).alias("verdict"),
        F.col("pattern.rule").alias("host_words"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"), [*LISTED, *HOST_WORDS, *PATH_WORDS])
