"""URL filtering: explicit allow/block rules first, then weighted keyword matching."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from footfall.llm.columns import ascii_lower, text_or_empty

ALLOW, BLOCK = "allow", "block"

# Terms that on their own identify adult, gambling, drug-selling or piracy sites.
STRICT_TERMS = tuple(
    "porn porno xxx hentai casino casinos viagra cialis warez keygen".split()
)

# Weights of terms that also have harmless uses. Category terms weigh more than clickbait terms.
SOFT_TERMS = {
    **dict.fromkeys("adult sex sexy nude escort erotic fetish".split(), 0.7),
    **dict.fromkeys("bet bets betting poker slots jackpot roulette".split(), 0.7),
    **dict.fromkeys(
        "pills pharmacy steroids replica payday torrent crack spam ads".split(), 0.7
    ),
    **dict.fromkeys(
        "free cheap buy win bonus hot girls cams x loan click track farm".split(), 0.4
    ),
}

# Captures the host and the path after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"

_HITS_TYPE = pa.struct(
    {"strict_hits": pa.int32(), "soft_hits": pa.int32(), "soft_weight": pa.float64()}
)


class Rule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to the path prefix `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class Vocabulary:
    """Terms that block a URL: any strict term, or distinct soft terms meeting both thresholds."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


def with_url_verdicts(
    pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Classify each `url` by its longest matching rule, falling back to term matching.

    Adds or replaces `host`, `path`, `rule` (its host and path, or null), `verdict`, the distinct
    term counts `strict_hits` and `soft_hits`, and `soft_weight`. A URL that is null or lacks "://"
    has an empty host and path; a null URL is allowed. Block rules win ties on length. Rows are
    processed independently without a shuffle, so the input may contain duplicates.
    """

    @arrow_udf(from_arrow_type(_HITS_TYPE))
    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(vocabulary)
        for urls in batches:
            yield pa.array(map(matcher.count, urls.to_pylist()), _HITS_TYPE)

    host, path = (
        regexp_extract(text_or_empty("url"), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": ascii_lower(host), "path": path})
    rule = _longest_matching_rule(rules, col("host"), col("path"))
    hits = count_terms(text_or_empty("url"))
    blocked_by_terms = (hits["strict_hits"] > 0) | (
        (hits["soft_hits"] >= vocabulary.min_soft_terms)
        & (hits["soft_weight"] >= vocabulary.min_soft_weight)
    )
    verdict = coalesce(rule["verdict"], when(blocked_by_terms, BLOCK).otherwise(ALLOW))
    return pages.withColumns(
        {
            "rule": rule["name"],
            "verdict": verdict,
            **{name: hits[name] for name in _HITS_TYPE.names},
        }
    )


class TermMatcher:
    """Finds all terms of a vocabulary in one pass over a URL, with an Aho-Corasick automaton."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._strict = {term.lower() for term in vocabulary.strict}
        self._soft = {term.lower(): weight for term, weight in vocabulary.soft.items()}
        self._automaton = ahocorasick.Automaton()
        for term in self._strict | self._soft.keys():
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def count(self, url: str) -> tuple[int, int, float]:
        """Return the distinct strict and soft term counts, and the total soft term weight."""
        terms = self.terms_in(url)
        weights = [self._soft[term] for term in terms - self._strict]
        return len(terms) - len(weights), len(weights), round(sum(weights), 9)

    def terms_in(self, url: str) -> set[str]:
        """Return the terms delimited by non-letters, alone or concatenated as in "freebets".

        "sussex" and "between" therefore match nothing. Case and percent-encoding are normalized.
        """
        text = f" {unquote(url).lower()} "
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        hits = [(last - len(term), last + 1, term) for last, term in matches]

        left_bounded, ends = [], set()
        for before, after, term in hits:
            if not text[before].isalpha() or before in ends:
                left_bounded.append((before, after, term))
                ends.add(after - 1)
        terms, starts = set(), set()
        for before, after, term in reversed(left_bounded):
            if not text[after].isalpha() or after in starts:
                terms.add(term)
                starts.add(before + 1)
        return terms


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    cases = []
    for rule in ranked:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {rule.verdict}")
        matches = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        cases.append(
            when(matches, struct(name.alias("name"), verdict.alias("verdict")))
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))
