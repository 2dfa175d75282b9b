"""URL filtering using explicit allow/block rules, with a weighted vocabulary as the fallback."""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, translate, when

ALLOW, BLOCK = "allow", "block"

# A single match on these terms indicates an adult, gambling, drug-selling or piracy site.
STRICT_TERMS = (
    "camgirl",
    "casino",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)
# Terms that legitimate sites also use, weighted by how strongly they indicate those categories, spam or tracking.
SOFT_TERMS = {
    **dict.fromkeys(
        (
            "adult",
            "betting",
            "escort",
            "jackpot",
            "nude",
            "pills",
            "poker",
            "sex",
            "slots",
            "spam",
        ),
        1.5,
    ),
    **dict.fromkeys(
        (
            "ads",
            "bet",
            "bets",
            "crack",
            "dating",
            "loans",
            "pharmacy",
            "replica",
            "torrent",
            "track",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("bonus", "cheap", "click", "farm", "free", "hot", "win", "x"), 0.5
    ),
}

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_DOMAIN_BOUNDARY_PATTERN = re.compile(r"^|\.")


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it contains any strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``soft_limit``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    soft_limit: float = 1.5

    def compile(self) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton that yields ``(term, weight)``. Strict terms have a weight of None."""
        automaton = ahocorasick.Automaton()
        for term, weight in {**self.soft, **dict.fromkeys(self.strict)}.items():
            automaton.add_word(term.lower(), (term.lower(), weight))
        automaton.make_automaton()
        return automaton


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], vocabulary: UrlVocabulary | None = None
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked.

    ``rules`` maps prefixes such as ``example.org/es/`` to a verdict. A rule matches its host and all subdomains when
    the URL path starts with the rule's path. The longest match takes precedence, with ties broken by the longer host.
    If no rule matches, the vocabulary is applied to the full percent-decoded, lowercased URL. Terms match only when
    not adjacent to another letter, so ``sussex`` does not match ``sex``.

    Returns, for every row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, the distinct term counts
    ``strict_hits`` and ``soft_hits``, and ``soft_weight``. A URL that is null or lacks ``://`` has an empty host and
    path. Rows are classified independently, so null ids and duplicates are preserved.
    """
    vocabulary = vocabulary or UrlVocabulary()
    if not set(rules.values()) <= {ALLOW, BLOCK} or not all(
        "/" in rule for rule in rules
    ):
        raise ValueError(f"a rule maps host/path to {ALLOW} or {BLOCK}")
    rules_by_host = defaultdict(list)
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        rules_by_host[host.lower()].append((slash + path, rule, verdict))

    def match_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = vocabulary.compile()
        for batch in filter(len, batches):
            matches = (
                _match_rule(rules_by_host, *parts)
                for parts in zip(batch["host"].to_pylist(), batch["path"].to_pylist())
            )
            hits = (_count_terms(automaton, url) for url in batch["url"].to_pylist())
            columns = [
                *(pa.array(column, pa.string()) for column in zip(*matches)),
                *map(pa.array, zip(*hits)),
            ]
            names = [
                "page_id",
                "host",
                "path",
                "rule",
                "verdict",
                "strict_hits",
                "soft_hits",
                "soft_weight",
            ]
            yield pa.record_batch([*batch.columns[:3], *columns], names)

    url = coalesce(col("url").cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed_urls = pages.select(
        col("page_id").cast("long"),
        host.alias("host"),
        path.alias("path"),
        url.alias("url"),
    )
    matched = parsed_urls.mapInArrow(
        match_urls,
        "page_id long, host string, path string, rule string, verdict string, "
        "strict_hits long, soft_hits long, soft_weight double",
    )
    is_soft_match = (col("soft_hits") >= vocabulary.min_soft_terms) & (
        col("soft_weight") >= vocabulary.soft_limit
    )
    term_verdict = when((col("strict_hits") > 0) | is_soft_match, BLOCK).otherwise(
        ALLOW
    )
    return matched.withColumn("verdict", coalesce("verdict", term_verdict))


def _match_rule(
    rules_by_host: Mapping[str, list[tuple[str, str, str]]], host: str, path: str
) -> tuple[str | None, str | None]:
    domains = (
        host[boundary.end() :] for boundary in _DOMAIN_BOUNDARY_PATTERN.finditer(host)
    )
    matches = (
        rule[1:]
        for domain in domains
        for rule in rules_by_host.get(domain, ())
        if path.startswith(rule[0])
    )
    return max(matches, key=lambda rule: len(rule[0]), default=(None, None))


def _count_terms(automaton: ahocorasick.Automaton, url: str) -> tuple[int, int, float]:
    padded = f" {unquote(url).lower()} "
    matched_terms = {
        term: weight
        for end_idx, (term, weight) in (
            automaton.iter(padded) if len(automaton) else ()
        )
        if not padded[end_idx - len(term)].isalpha()
        and not padded[end_idx + 1 : end_idx + 2].isalpha()
    }
    soft_weights = [weight for weight in matched_terms.values() if weight is not None]
    return (
        len(matched_terms) - len(soft_weights),
        len(soft_weights),
        float(sum(soft_weights)),
    )
