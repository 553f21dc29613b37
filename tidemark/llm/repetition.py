"""Periodic runs: stretches of a text that repeat the same words over and over.

A suffix automaton of the words gives each end of a prefix a path of suffixes,
longest first.  Every suffix remembers where it ended last.  Appending a word
recolours the path of the new prefix, as the access of a link-cut tree does,
and each stretch of old colour that it meets names the longest suffix that
last ended there.  If that suffix is longer than the way back, both places
overlap: the words between repeat with that distance as their period.  The last
end at which a start and period are seen ends the run.

Before that, a text is cut wherever two neighbouring words stand together too
rarely to lie in one run, so ordinary prose needs no automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run is at least so many words long, and repeats its period so often.
LEAST_WORDS = 6
LEAST_REPEATS = 4


def repetitive_stretches(ids: np.ndarray, repeats: int = LEAST_REPEATS) -> list[tuple[int, int]]:
    """Bounds of the stretches outside which no run can lie.

    A run repeats each pair of neighbouring words ``repeats - 1`` times or more.
    Cutting at rarer pairs makes others rare in turn; this ends when a pass cuts little.
    """
    if len(ids) < 2:
        return []
    at = np.arange(len(ids) - 1)
    pairs = ids[:-1].astype(np.int64) * (int(ids.max()) + 1) + ids[1:]
    stretch = np.zeros(len(at), np.int64)
    while len(at):
        _, kinds, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        # One kind of pair counts anew in every stretch.
        _, own, counts = np.unique(stretch * len(counts) + kinds, return_inverse=True, return_counts=True)
        often = counts[own] >= repeats - 1
        before = len(at)
        at, pairs = at[often], pairs[often]
        stretch = np.cumsum(np.diff(at, prepend=at[:1]) > 1)
        if len(at) > before * 7 // 8:
            break
    if not len(at):
        return []
    first = np.flatnonzero(np.diff(stretch, prepend=-1))
    return list(zip(at[first].tolist(), (at[np.append(first[1:], len(at)) - 1] + 2).tolist(), strict=True))


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton: each state's longest length and suffix link, and the state of each prefix.

    State 0 is the empty suffix.
    """
    length, link, moves, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        moves.append({})
        state = last
        while state >= 0 and word not in moves[state]:
            moves[state][word] = new
            state = link[state]
        if state >= 0:
            target = moves[state][word]
            if length[target] != length[state] + 1:
                copy = len(length)
                length.append(length[state] + 1)
                link.append(link[target])
                moves.append(moves[target].copy())
                link[target] = copy
                while state >= 0 and moves[state].get(word) == target:
                    moves[state][word] = copy
                    state = link[state]
                target = copy
            link[new] = target
        prefixes.append(new)
        last = new
    return length, link, prefixes


class LastEnds:
    """Where each suffix ended last, kept along the paths of a link-cut tree over the suffix links.

    Every path is a splay tree ordered by suffix length and has one last end,
    which stands at its root.
    """

    def __init__(self, link: list[int]):
        self.up = [max(parent, 0) for parent in link]
        self.short = [0] * len(link)
        self.long = [0] * len(link)
        self.end = [0] * len(link)

    def _raise(self, x: int) -> None:
        """Make ``x`` the root of its path's tree."""
        up, short, long, end = self.up, self.short, self.long, self.end
        while True:
            y = up[x]
            on_short = short[y] == x
            if not y or not (on_short or long[y] == x):
                return
            z = up[y]
            y_short = short[z] == y
            inner = z and (y_short or long[z] == y)
            # A double step turns the parent first if all three lie in one direction, else the node twice.
            turns = ((y, z), (x, y)) if inner and y_short == on_short else ((x, y), (x, z)) if inner else ((x, y),)
            for low, high in turns:
                above = up[high]
                if short[high] == low:
                    moved = short[high] = long[low]
                    long[low] = high
                else:
                    moved = long[high] = short[low]
                    short[low] = high
                if moved:
                    up[moved] = high
                up[high], up[low] = low, above
                if above:
                    if short[above] == high:
                        short[above] = low
                    elif long[above] == high:
                        long[above] = low
                end[low] = end[high]

    def access(self, state: int, now: int) -> Iterator[tuple[int, int]]:
        """Let all suffixes of ``state`` end at ``now``; yield the longest state of each former end, and that end."""
        up, long, end = self.up, self.long, self.end
        x, below = state, 0
        while x:
            self._raise(x)
            cut = long[x]
            if cut:
                end[cut] = end[x]
            if end[x]:
                yield x, end[x]
            long[x] = below
            x, below = up[x], x
        self._raise(state)
        end[state] = now


def runs_of(words: list[int], least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """All maximal runs as start, length and smallest period; ``repeats`` must be 3 or more."""
    length, link, prefixes = suffix_links(words)
    ends, found = LastEnds(link), {}
    for now, state in enumerate(prefixes, 1):
        for suffix, former in ends.access(state, now):
            period = now - former
            if length[suffix] >= (repeats - 1) * period and length[suffix] + period >= least:
                found[former - length[suffix], period] = now
    return sorted((start, end - start, period) for (start, period), end in found.items())


def text_runs(text: str | None) -> tuple[np.ndarray, str]:
    """A text's runs, one row of start, length and period each, and its words without the repeats."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    runs = [(start + a, n, period) for a, b in repetitive_stretches(ids) if b - a >= LEAST_WORDS
            for start, n, period in runs_of(ids[a:b].tolist())]
    found = np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)
    if len(found):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return found, b" ".join(words).decode("utf-8", "surrogatepass")


def with_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add a text's runs and the text with each run cut down to its first period.

    ``runs`` is an array of ``start, length, period`` in words, by start and
    then period; ``collapsed`` holds the words that stay, one space between them.
    Words are split at ASCII white space.  A null or blank text has no run and an
    empty ``collapsed``.  Columns of these names are replaced, others kept.
    Memory grows with the longest repetitive stretch of a text.
    """
    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [text_runs(t) for t in texts]
        return pd.DataFrame({"starts": [r[:, 0] for r, _ in found], "lengths": [r[:, 1] for r, _ in found],
                             "periods": [r[:, 2] for r, _ in found], "collapsed": [c for _, c in found]})

    zipped = F.transform(F.arrays_zip("__runs.starts", "__runs.lengths", "__runs.periods"), lambda r: F.struct(
        r["starts"].alias("start"), r["lengths"].alias("length"), r["periods"].alias("period")))
    return (docs.withColumn("__runs", scan(F.col(text)))
            .withColumns({runs: zipped, collapsed: F.col("__runs.collapsed")}).drop("__runs"))


def strongest_run(runs: str) -> Column:
    """The run with the greatest length in periods; ties go to the smallest start, then period."""
    def stronger(a: Column, b: Column) -> Column:
        # Runs are in order of start and period, so an equal one that comes later does not replace the first.
        return F.when(a["length"].isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a)

    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    return F.aggregate(runs, none, stronger)
