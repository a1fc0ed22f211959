"""URL filtering with many glob rules at once.

All patterns are packed into the bits of a few 64-bit words.  One step per character moves every
pattern forward together (the Shift-And automaton), for a whole batch of URLs at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import ascii_lower

_ONE, _TOP = np.uint64(1), np.uint64(63)


@dataclass(frozen=True)
class UrlRule:
    """A glob over canonical URLs, its verdict, and the name reported when it decides.

    ``*`` stands for any run of characters without a slash, ``**`` for any run, ``?`` for one
    byte other than a slash.  A canonical URL is a dot, the lower-cased host and the path.
    """

    glob: str
    verdict: str
    name: str | None = None


def host_rule(rule: str, verdict: str) -> UrlRule:
    """Rule for ``host/path``: the host and all its subdomains, every path that starts so."""
    return UrlRule(f"*.{rule}**", verdict, rule)


# Words in host names that mark spam and adult sites, and endings of files that hold no text.
SPAM_HOST_WORDS = ("casino", "cheap-pills", "escort", "porn", "spam", "torrent", "viagra", "xxx")
BINARY_ENDINGS = ("avi", "exe", "gif", "gz", "jpeg", "jpg", "mp3", "mp4", "pdf", "png", "zip")

GENERAL_RULES = (
    [UrlRule(f"*{word}*{path}", "block") for word in SPAM_HOST_WORDS for path in ("", "/**")]
    + [UrlRule(f"*/**.{ending}", "block") for ending in BINARY_ENDINGS])


class GlobAutomaton:
    """Bit masks of a list of globs.

    Every glob owns one bit per state.  ``step[c]`` has the states that character ``c`` enters
    from the state before, ``stay[c]`` those that a wildcard lets it remain in.
    """

    def __init__(self, globs: list[str]):
        any_byte = np.ones(256, bool)
        no_slash = any_byte.copy()
        no_slash[ord("/")] = False
        steps, stays, self.final = [], [], []
        starts = []
        for glob in globs:
            starts.append(len(steps))
            steps.append(np.zeros(256, bool))
            stays.append(np.zeros(256, bool))
            raw = glob.encode()
            i = 0
            while i < len(raw):
                if raw[i:i + 2] == b"**":
                    stays[-1] = any_byte
                    i += 2
                    continue
                if raw[i:i + 1] == b"*":
                    stays[-1] = stays[-1] | no_slash
                else:
                    enters = no_slash if raw[i:i + 1] == b"?" else np.arange(256) == raw[i]
                    steps.append(enters)
                    stays.append(np.zeros(256, bool))
                i += 1
            self.final.append(len(steps) - 1)
        self.words = max(1, -(-len(steps) // 64))
        self.step, self.stay = self._packed(steps), self._packed(stays)
        self.start = np.zeros(self.words, np.uint64)
        for s in starts:
            self.start[s // 64] |= _ONE << np.uint64(s % 64)

    def _packed(self, states: list[np.ndarray]) -> np.ndarray:
        masks = np.zeros((256, self.words), np.uint64)
        for bit, chars in enumerate(states):
            masks[chars, bit // 64] |= _ONE << np.uint64(bit % 64)
        return masks

    def first_match(self, texts: list[bytes]) -> np.ndarray:
        """Number of the first glob that matches each whole text, -1 where none does."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")
        at = (np.cumsum(lengths) - lengths)[order]
        chars = np.frombuffer(b"".join(texts), np.uint8)
        # Longest first: the texts that still have a character left are always the first ones.
        left = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        state = np.tile(self.start, (len(texts), 1))
        for t, n in enumerate(left):
            now, c = state[:n], chars[at[:n] + t]
            moved = now << _ONE
            moved[:, 1:] |= now[:, :-1] >> _TOP
            state[:n] = (moved & self.step[c]) | (now & self.stay[c])
        found = np.full(len(texts), -1, np.int32)
        for k in range(len(self.final) - 1, -1, -1):
            bit = self.final[k]
            hit = (state[:, bit // 64] >> np.uint64(bit % 64)) & _ONE
            found[order[hit.astype(bool)]] = k
        return found


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path between the host and the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url",
               keep: tuple[str, ...] = ("page_id",), default: str = "allow") -> DataFrame:
    """Verdict on every URL: that of the first rule in the list that matches, else ``default``.

    Returns the ``keep`` columns, ``host``, ``path``, ``rule`` (the deciding rule's name, if any),
    ``glob`` and ``verdict``, one row per input row.  A missing URL, or one without ``://``, has an
    empty host and path.  Other input columns are not looked at, whatever their names.
    """
    automaton = GlobAutomaton([r.glob for r in rules])

    @F.pandas_udf("int")
    def first_rule(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            yield pd.Series(automaton.first_match(urls.tolist()))

    split = pages.select(*keep, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    canonical = F.concat(F.lit("."), F.col("host"), F.col("path")).cast("binary")
    judged = split.withColumn("_rule", first_rule(canonical))

    def of_rule(values: list, otherwise: Column) -> Column:
        if not rules:
            return otherwise
        table = F.array(*[F.lit(v).cast("string") for v in values])
        return F.when(F.col("_rule") >= 0, F.get(table, F.col("_rule"))).otherwise(otherwise)

    none = F.lit(None).cast("string")
    return judged.select(*keep, "host", "path", of_rule([r.name for r in rules], none).alias("rule"),
                         of_rule([r.verdict for r in rules], F.lit(default)).alias("verdict"),
                         of_rule([r.glob for r in rules], none).alias("glob"))
