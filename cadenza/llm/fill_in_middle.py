"""Fill-in-the-middle rewriting of whole texts, cut at two random units.

A unit is a run of letters A-Z or any other single character.  Both cuts are drawn as unit ranks
and turned into code-point places by a skip list over the units, whose links carry both widths.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Shares, in percent, of texts that are rewritten, and of those with the suffix first.
REWRITTEN, SUFFIX_FIRST = 90, 20
# One node in so many also stands in the next express lane.
SPARSITY = 16


def unit_widths(text: str) -> np.ndarray:
    """Code points in every unit of a text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    small = (points | 32) - 97 < 26  # Unsigned, so smaller code points wrap round to large ones.
    starts = np.flatnonzero(~(small[1:] & small[:-1])) + 1
    return np.diff(starts, prepend=0, append=len(points)) if len(points) else np.zeros(0, np.int64)


class SkipList:
    """Indexable skip list over the units of a text.

    Every link of a lane knows how many units and how many code points it passes.  A node's height
    comes from a hash of its number, so lanes thin out at random yet reruns build the same list.
    """

    def __init__(self, widths: np.ndarray):
        nodes, chars = np.arange(len(widths)), np.asarray(widths, np.int64)
        units, down = np.ones(len(widths), np.int64), nodes
        self.n, self.lanes = len(widths), [(units, chars, down)]
        while len(nodes) > 2 * SPARSITY:
            mixed = (nodes.astype(np.uint64) + np.uint64(len(self.lanes))) * np.uint64(0x9E3779B97F4A7C15)
            stays = mixed >> np.uint64(40) & np.uint64(SPARSITY - 1) == 0
            stays[0] = True  # The head stands in every lane.
            down = np.flatnonzero(stays)
            if len(down) == len(nodes):
                break
            units, chars, nodes = np.add.reduceat(units, down), np.add.reduceat(chars, down), nodes[down]
            self.lanes.append((units, chars, down))

    def place(self, rank: int) -> int:
        """Code points before the unit with number ``rank``; all of them for the number of units."""
        at = passed = chars = 0
        for units, widths, down in reversed(self.lanes):
            while at < len(units) and passed + units[at] <= rank:
                passed += int(units[at])
                chars += int(widths[at])
                at += 1
            if passed == rank:
                return chars
            at = int(down[at])
        return chars


def cut_places(text: str | None, first: int, second: int) -> tuple[int, int, int]:
    """Units of a text, and code points before the smaller and the larger of two drawn cuts."""
    units = SkipList(unit_widths(text or ""))
    low, high = sorted((first % (units.n + 1), second % (units.n + 1)))
    return units.n, units.place(low), units.place(high)


def restore(output: Column, form: Column) -> Column:
    """The text from which a rewritten one was made."""
    middle = F.substring_index(output, MIDDLE, -1)
    body = F.substring_index(F.substr(output, F.lit(len(PREFIX) + 1)), MIDDLE, 1)
    spm = F.concat(F.substring_index(body, PREFIX, -1), middle, F.substring_index(body, PREFIX, 1))
    psm = F.concat(F.substring_index(body, SUFFIX, 1), middle, F.substring_index(body, SUFFIX, -1))
    return F.when(form == "plain", output).when(form == "spm", spm).otherwise(psm)


def fill_in_middle(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",), seed: int = 1) -> DataFrame:
    """The ``keep`` columns, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: unchanged, as are
    some texts by chance, empty ones and those that contain a marker.  Draws depend on the seed and
    the document id alone, so repeated ids are cut alike; missing ids share one draw.  A missing text
    counts as empty.
    """
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]

    @F.pandas_udf("n long, low long, high long")
    def cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_places(*row) for row in zip(texts, first, second)], columns=["n", "low", "high"],
                            dtype="int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(*keep, text.alias("_text"), cuts(text, draws[0], draws[1]).alias("_cut"),
                            draws[2].alias("_rewrite"), draws[3].alias("_order"))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(F.col("_text"), F.lit(marker))
    plain = (F.col("_text") == "") | marked | (F.col("_rewrite") % 100 >= REWRITTEN)
    form = F.when(plain, "plain").when(F.col("_order") % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    low, high, whole = F.col("_cut.low"), F.col("_cut.high"), F.col("_text")
    prefix = F.substr(whole, F.lit(1), low)
    middle = F.substr(whole, low + 1, high - low)
    suffix = F.substr(whole, high + 1)
    psm = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    spm = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    changed = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        *keep, F.col("_cut.n").alias("n"), "form", F.when(changed, low).alias("prefix_chars"),
        F.when(changed, high - low).alias("middle_chars"),
        F.when(~changed, whole).when(F.col("form") == "spm", spm).otherwise(psm).alias("output"))
