"""URL filtering by many rules, found through the rarest literal token of each.

Testing every rule on every URL is slow for long rule lists. Here each rule is filed under the one
of its tokens (runs of letters and digits that a matching URL must hold whole) that the fewest URLs
hold. The tokens of a URL then fetch the rules that may fit, and only those run as regular
expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile("[a-z0-9]+")
_LOWER = {upper: upper + 32 for upper in range(65, 91)}


@dataclass(frozen=True)
class UrlRule:
    """What to do with matching URLs: ``verdict`` is ``allow`` or ``block``.

    A *site rule* is a host and a path prefix such as ``example.org/es/``; it fits the host and all
    its subdomains. A *pattern* (``site=False``) is text found anywhere in host and path, in which
    ``*`` stands for any characters, such as ``/login*.php``.
    """

    text: str
    verdict: str
    site: bool = True

    def regex(self) -> re.Pattern[str]:
        body = ".*".join(map(re.escape, self.text.split("*"))) if not self.site else re.escape(self.text)
        return re.compile((r"(?:[^/]*\.)?" if self.site else ".*") + body, re.DOTALL)

    def tokens(self) -> set[str]:
        """Tokens that every matching URL holds whole: not those that the URL may continue."""
        closed = (" " if self.site else "*") + self.text + "*"
        return {m[0] for m in TOKEN.finditer(closed.lower()) if "*" not in (closed[m.start() - 1], closed[m.end()])}


@dataclass
class RuleIndex:
    """Rules by token; the longest fitting site rule wins, then the longest fitting pattern."""

    by_token: dict[str, list[tuple[re.Pattern[str], UrlRule]]]
    always: list[tuple[re.Pattern[str], UrlRule]]

    @classmethod
    def build(cls, rules: Sequence[UrlRule], urls_with: dict[str, int]) -> RuleIndex:
        by_token, always = defaultdict(list), []
        for rule in rules:
            tokens = rule.tokens()
            place = by_token[min(tokens, key=lambda t: (urls_with.get(t, 0), t))] if tokens else always
            place.append((rule.regex(), rule))
        return cls(dict(by_token), always)

    def best(self, host: str, path: str) -> UrlRule | None:
        target = host + path
        found = list(self.always)
        for token in set(TOKEN.findall(target.lower())):
            found += self.by_token.get(token, ())
        fitting = [rule for regex, rule in found if regex.match(target)]
        return max(fitting, key=lambda r: (r.site, len(r.text), r.text), default=None)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match("[^/?#]*", rest)[0]
    return host.translate(_LOWER), re.match("(?:/[^?#]*)?", rest[len(host):])[0]


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Apply ``rules`` to every URL.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the winning site rule or null), ``verdict`` (that of
    the site rule, else of the longest fitting pattern, else ``default``) and ``pattern`` (the winning
    pattern or null), one row per input row. URLs that are null or have no ``://`` fit no site rule. The rule
    list goes to every task, so it should hold at most some hundred thousand rules.
    """
    urls = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"))
    tokens = sorted(set().union(*(rule.tokens() for rule in rules)))
    index = RuleIndex.build(rules, _urls_with(urls, tokens))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url in batch["url"].to_pylist():
                host, path = split_url(url)
                rule = index.best(host, path)
                rows.append((host, path, rule.text if rule and rule.site else None, rule.verdict if rule else default,
                             rule.text if rule and not rule.site else None))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([batch["page_id"], *(pa.array(c, pa.string()) for c in columns)],
                                             ["page_id", "host", "path", "rule", "verdict", "pattern"])

    return urls.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string, pattern string")


def _urls_with(urls: DataFrame, tokens: list[str]) -> dict[str, int]:
    """In how many URLs each of the rules' tokens occurs."""
    if not tokens:
        return {}
    wanted = urls.sparkSession.createDataFrame([(t,) for t in tokens], "token string")
    held = urls.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit("([a-z0-9]+)"), F.lit(1)))).alias("token"))
    return {row.token: row.n for row in held.join(F.broadcast(wanted), "token").groupBy("token").agg(F.count("*").alias("n")).collect()}
