"""URL filter: rules by host and path, then a weighted vocabulary.

An Aho-Corasick automaton counts vocabulary terms in the whole URL, also after
``?`` and where no scheme is given. A term counts only between boundaries, that is not inside a longer word. One strict
term rejects a URL, and so do several distinct soft ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that mark a page as unwanted by themselves, in English, Spanish, French and German.
STRICT_TERMS = (
    "camgirls", "casino", "casinos", "escorts", "glücksspiel", "hentai", "kasino", "malware", "milf", "phishing", "porn", "porno", "pornos",
    "pornografia", "pornhub", "putas", "spam", "spielautomaten", "sportsbook", "tragaperras", "viagra", "warez", "xnxx", "xvideos", "xxx",
)
# Terms that do so only together.
SOFT_TERMS = (
    "adult", "adulte", "adultos", "apuestas", "bet", "bets", "betting", "bingo", "bonus", "cheap", "cialis", "crack", "cracked", "credito",
    "dating", "discount", "erotic", "erotik", "erotique", "farm", "farmacia", "free", "gratis", "gratuit", "jackpot", "keygen", "kostenlos",
    "kredit", "levitra", "loan", "loans", "lottery", "nude", "nudes", "paris-sportifs", "payday", "pharmacie", "pharmacy", "pill", "pills",
    "poker", "replica", "roulette", "serial", "sex", "sexe", "sexo", "sexy", "slot", "slots", "steroids", "torrent", "torrents", "tramadol",
    "wetten", "win", "xanax",
)


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and paths that start alike."""

    verdict: str
    host: str
    path: str


class UrlVocabulary:
    def __init__(self, strict: Sequence[str], soft: Sequence[str]):
        self.strict, self.soft = tuple(strict), tuple(soft)
        self._automaton = None

    def __getstate__(self) -> dict:
        return {"strict": self.strict, "soft": self.soft, "_automaton": None}

    def find(self, place: str) -> tuple[list[str], list[str]]:
        """The distinct strict and soft terms in a lower-case string."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for strict, terms in ((False, self.soft), (True, self.strict)):
                for term in terms:
                    self._automaton.add_word(term, (term, strict))
            if len(self._automaton):
                self._automaton.make_automaton()
        found: tuple[set[str], set[str]] = (set(), set())
        for last, (term, strict) in self._automaton.iter(place) if len(self._automaton) else ():
            first = last - len(term) + 1
            inside = first and place[first - 1].isalnum() or last + 1 < len(place) and place[last + 1].isalnum()
            if not inside:
                found[not strict].add(term)
        return sorted(found[0]), sorted(found[1])


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``, cut before the path and before ``?`` or
    ``#``. A-Z of the host is lower-cased."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(
    pages: DataFrame,
    url: str,
    rules: Sequence[Rule] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_terms: int = 2,
) -> DataFrame:
    """``pages`` with host, path, the longest ``rule`` that fits, ``verdict``
    (``allow`` or ``block``) and the ``terms`` found.

    Without a fitting rule the vocabulary decides: one strict term or
    ``soft_terms`` distinct soft ones block. A URL without ``://`` has an empty
    host and path, but its terms count. An absent one is allowed.
    """
    vocabulary = pages.sparkSession.sparkContext.broadcast(UrlVocabulary(strict, soft))

    @F.arrow_udf("strict array<string>, soft array<string>")
    def terms(places: pa.Array) -> pa.Array:
        found = [vocabulary.value.find(p) for p in places.to_pylist()]
        kind = pa.list_(pa.string())
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind) for i in (0, 1)], ["strict", "soft"])

    host, path = _host_and_path(F.col(url))
    named = pages.withColumns({"host": host, "path": path})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    found = named.withColumn("_terms", terms(F.lower(F.coalesce(F.col(url), F.lit("")))))
    unwanted = (F.size("_terms.strict") > 0) | (F.size("_terms.soft") >= soft_terms)
    return found.withColumns({
        "rule": rule,
        "verdict": F.coalesce(verdict, F.when(unwanted, "block").otherwise("allow")),
        "terms": F.concat("_terms.strict", "_terms.soft"),
    }).drop("_terms")
