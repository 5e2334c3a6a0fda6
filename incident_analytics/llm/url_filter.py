"""Judging urls by host rules and a weighted vocabulary.

Host rules are compiled into column expressions.  Every url also passes an
Aho-Corasick automaton of weighted terms: a strict term weighs enough to
reject alone, soft terms only when several distinct ones occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm.tables import read_table


class HostRule(NamedTuple):
    """A host with all its subdomains, and what the path must start with."""
    host: str
    path: str
    verdict: str


HOST_RULES = (
    HostRule("org", "/", "allow"),
    HostRule("example.org", "/es/", "block"),
    HostRule("example.org", "/en/1", "block"),
    HostRule("com", "/fr/", "allow"),
    HostRule("com", "/de/", "block"),
)

REJECT_WEIGHT = 1.0
STRICT, SOFT = 1.0, 0.5
#: Terms of adult, gambling, drug and spam sites.  Soft terms are innocent alone.
URL_TERMS = {
    **dict.fromkeys((
        "casino", "cialis", "escorts", "hentai", "milf", "poker", "porn", "porno", "slots",
        "viagra", "xxx"), STRICT),
    **dict.fromkeys((
        "adult", "bet", "bets", "betting", "bonus", "cam", "cams", "cheap", "dating", "farm",
        "free", "girls", "hot", "jackpot", "loan", "loans", "meds", "nude", "pharmacy", "pill",
        "pills", "replica", "sex", "sexy", "spam", "win", "x"), SOFT),
}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Parameters that name where a visitor came from, not what the page is about.
_REFERRER = r"(?i)([?&](?:ref|referr?er|utm_source)=)[^&#]*"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the
    end, A-Z in lower case; empty for null or a url without ``://``."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[HostRule]) -> tuple[Column, Column]:
    """(rule text, verdict) of the longest rule that fits, nulls where none does."""
    longest_first = sorted(rules, key=lambda r: len(r.host) + len(r.path), reverse=True)
    fits = [((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
            for r in longest_first]
    pick = lambda values: F.coalesce(F.lit(None).cast("string"), *[
        F.when(fit, F.lit(value)) for fit, value in zip(fits, values)])
    return pick([r.host + r.path for r in longest_first]), pick([r.verdict for r in longest_first])


def _automaton(terms: Mapping[str, float]):
    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, term)
    found.make_automaton()
    return found


def term_hits(terms: Mapping[str, float]):
    """A function of a url column: the distinct terms in it, percent-encoded or
    not, that are bounded by other characters than ASCII letters and digits,
    sorted."""

    @F.pandas_udf("array<string>")
    def hits(texts: pd.Series) -> pd.Series:
        automaton = _automaton(terms)
        inner = set("abcdefghijklmnopqrstuvwxyz0123456789")

        def of(text: str) -> list[str]:
            text = f" {unquote(text).lower()} "
            return sorted({term for end, term in automaton.iter(text)
                           if text[end + 1] not in inner and text[end - len(term)] not in inner})

        return texts.map(of)

    return hits


def judge_urls(pages: DataFrame, rules: Iterable[HostRule] = HOST_RULES,
               terms: Mapping[str, float] = URL_TERMS, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, terms``.

    The verdict is the rule's where one fits.  Otherwise a page is blocked
    when the weights of the distinct terms in the whole url reach
    ``REJECT_WEIGHT``; only the values of referrer parameters don't count.  A url
    without ``://`` has an empty host and path and fits no rule, but its terms
    count.  A null or empty url is allowed.
    Repeated rows are judged one by one; other columns are ignored.
    """
    weights = F.create_map(*[F.lit(x) for pair in terms.items() for x in pair])
    searched = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), _REFERRER, "$1")
    parts = pages.select(id_col, url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"), term_hits(terms)(searched).alias("terms"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    weight = F.aggregate("terms", F.lit(0.0), lambda total, term: total + weights[term])
    return parts.select(
        id_col, "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(weight >= REJECT_WEIGHT, "block").otherwise("allow"))
        .alias("verdict"), "terms")


def run_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's url judged by the default rules and vocabulary."""
    return judge_urls(read_table(spark, root, "pages"))
