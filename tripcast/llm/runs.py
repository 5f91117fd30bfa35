"""Find stretches of a text that repeat periodically, such as a line pasted over and over, and collapse them.

Every run holds a Lyndon word of its period's length at which, under the order of words or its reverse, the longest
Lyndon word begins.  Both Lyndon arrays come from the first phase of a suffix sorter that groups suffixes by their Lyndon
prefix.  Each Lyndon word and the one after it are then compared to both sides, which yields the whole run.

Texts are independent, so nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.texts import with_found

MIX = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that begins at each place; the end of the text is smaller than any code.

    Suffixes that share a Lyndon prefix form a group, a range of ``table``.  Taken from the greatest group down, each
    suffix lengthens the prefix of the nearest smaller suffix to its left, which moves up to a group of its own.
    """
    n = len(codes)
    table = np.argsort(codes, kind="stable")
    ordered = codes[table]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:n])
    size, prefix = [0] * n, [0] * n
    for start, count in zip(starts.tolist(), np.diff(np.r_[starts, n]).tolist()):
        size[start], prefix[start] = count, 1
    group = np.zeros(n, dtype="int64")
    group[table] = np.repeat(starts, np.diff(np.r_[starts, n]))
    place = np.zeros(n, dtype="int64")
    place[table] = np.arange(n)
    table, group, place = table.tolist(), group.tolist(), place.tolist()
    smaller, found, end = [-1] * n, [0] * n, n
    while end:
        start = group[table[end - 1]]
        length = prefix[start]
        reached: dict[int, int] = {}
        for i in sorted(table[start:end]):
            found[i] = length
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                reached[j] = reached.get(j, 0) + 1
        end = start
        by_count: dict[int, list[int]] = {}
        for j, count in reached.items():
            by_count.setdefault(count, []).append(j)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, list[int]] = {}
            for j in by_count[count]:
                moved.setdefault(group[j], []).append(j)
            for old, members in moved.items():
                new = old + size[old] - len(members)
                size[old] -= len(members)
                size[new], prefix[new] = len(members), prefix[old] + count * length
                to = new + len(members)
                for j in members:
                    to -= 1
                    # Whoever stands at the new place takes the old one.
                    other, at = table[to], place[j]
                    table[at], place[other] = other, at
                    table[to], place[j] = j, to
                    group[j] = new
    return np.array(found, dtype="int64")


class Extensions:
    """How far two places of a text agree, to the right and to the left, by names of blocks of 1, 2, 4, ... codes."""

    def __init__(self, codes: np.ndarray, longest: int):
        self.size, self.names = len(codes), [np.unique(codes, return_inverse=True)[1].astype("int64")]
        while 1 << len(self.names) <= min(longest, len(codes)):
            last, half = self.names[-1], 1 << (len(self.names) - 1)
            pairs = last[:len(last) - half] * (last.max() + 1) + last[half:]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype("int64"))

    def _agree(self, a: np.ndarray, b: np.ndarray, sign: int) -> np.ndarray:
        total = np.zeros(len(a), dtype="int64")
        for level in reversed(range(len(self.names))):
            names, block = self.names[level], 1 << level
            left, right = (a + total, b + total) if sign > 0 else (a - total - block, b - total - block)
            fits = (np.minimum(left, right) >= 0) & (np.maximum(left, right) < len(names))
            same = np.zeros(len(a), dtype=bool)
            same[fits] = names[left[fits]] == names[right[fits]]
            total += np.where(same, block, 0)
        return total

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of what begins at ``a`` and at ``b``."""
        return self._agree(a, b, 1)

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of what ends before ``a`` and before ``b``."""
        return self._agree(a, b, -1)


def candidates(codes: np.ndarray, owner: np.ndarray, least: int, exponent: int) -> np.ndarray:
    """Which words may lie in a run: those in a gram that its text holds twice.

    A run of period q repeats all its grams of (run length - q) words or fewer at a distance of q.
    """
    gram = min(max(least, exponent * q) - q for q in range(1, least + 1))
    inside = np.zeros(len(codes), dtype=bool)
    count = len(codes) - gram + 1
    if count < 1:
        return inside
    value = owner.astype("uint64")[:count] * MIX
    for i in range(gram):
        value = (value ^ (value >> np.uint64(29)) ^ codes[i:i + count].astype("uint64")) * MIX
    whole = np.flatnonzero(owner[:count] == owner[gram - 1:])
    by = whole[np.argsort(value[whole], kind="stable")]
    again = value[by][1:] == value[by][:-1]
    twice = by[np.r_[False, again] | np.r_[again, False]] if len(by) else by
    edge = np.zeros(len(codes) + 1, dtype="int64")
    edge[twice] += 1
    np.add.at(edge, twice + gram, -1)
    return np.cumsum(edge[:-1]) > 0


def find_runs(codes: np.ndarray, owner: np.ndarray, least: int, exponent: int) -> np.ndarray:
    """(first word, length, period) of every run in concatenated texts, in ascending order."""
    inside = candidates(codes, owner, least, exponent)
    held = np.flatnonzero(inside)
    if not len(held):
        return np.zeros((0, 3), dtype="int64")
    cuts = np.flatnonzero((np.diff(held) != 1) | (np.diff(owner[held]) != 0)) + 1
    begins, ends = np.r_[0, cuts], np.r_[cuts, len(held)]
    long = ends - begins >= least
    pieces = [held[a:b] for a, b in zip(begins[long].tolist(), ends[long].tolist())]
    if not pieces:
        return np.zeros((0, 3), dtype="int64")
    # One code of its own after each piece keeps comparisons inside it.
    top = int(codes.max()) + 1
    joined = np.concatenate([x for i, p in enumerate(pieces) for x in (codes[p], [top + i])])
    at = np.cumsum([0] + [len(p) + 1 for p in pieces[:-1]])
    roots, periods = [], []
    for begin, piece in zip(at.tolist(), pieces):
        part = np.unique(codes[piece], return_inverse=True)[1]
        for lengths in (lyndon_lengths(part), lyndon_lengths(part.max() - part)):
            roots.append(begin + np.arange(len(part)))
            periods.append(lengths)
    root, period = np.concatenate(roots), np.concatenate(periods)
    agree = Extensions(joined, max(map(len, pieces)))
    before = agree.left(root, root + period)
    length = before + period + agree.right(root, root + period)
    good = length >= np.maximum(least, exponent * period)
    first = (root - before)[good]
    piece = np.searchsorted(at, first, side="right") - 1
    origin = np.array([p[0] for p in pieces])
    return np.unique(np.stack([first - at[piece] + origin[piece], length[good], period[good]], axis=1), axis=0)


def collapse_runs(docs: DataFrame, text: str, least: int = 6, exponent: int = 4, name: str = "found") -> DataFrame:
    """Add the runs of each text, and what is left of it once they are collapsed, as the struct ``name``.

    A run is a stretch of ``least`` words or more that repeats its first ``period`` words, the fewest possible, at least
    ``exponent`` times (the last time may be cut short) and that no neighbouring word continues.  The struct has
    ``n_words``; ``runs``, an array of ``start`` (a word number from 0), ``length`` and ``period`` in ascending order; and
    ``collapsed``, the words that no run contains after its first period, joined by single spaces.  Words are runs of
    anything but ASCII white space and compare exactly.  A null or blank text has no words and no runs.  All columns of
    ``docs`` stay, but for one called ``name``, which is replaced.
    """
    if exponent < 2 or least < exponent:
        raise ValueError("a run repeats its period twice or more and has at least as many words")

    def search(data: list[bytes]) -> dict[str, pa.Array]:
        texts = [t.split() for t in data]
        known: dict[bytes, int] = {}
        codes = np.fromiter((known.setdefault(w, len(known)) for t in texts for w in t), dtype="int64")
        count = np.array([len(t) for t in texts])
        owner, begin = np.repeat(np.arange(len(texts)), count), np.cumsum(count) - count
        found = find_runs(codes, owner, least, exponent)
        edge = np.zeros(len(codes) + 1, dtype="int64")
        np.add.at(edge, found[:, 0] + found[:, 2], 1)
        np.add.at(edge, found[:, 0] + found[:, 1], -1)
        stays = np.cumsum(edge[:-1]) == 0
        cut = np.searchsorted(found[:, 0], np.r_[begin, len(codes)])
        for i in np.flatnonzero(np.diff(cut)).tolist():
            texts[i] = [texts[i][j] for j in np.flatnonzero(stays[begin[i]:begin[i] + count[i]]).tolist()]
        found[:, 0] -= np.repeat(begin, np.diff(cut))
        spans = pa.StructArray.from_arrays([pa.array(c) for c in found.T], names=["start", "length", "period"])
        return {"n_words": pa.array(count, pa.int64()), "runs": pa.ListArray.from_arrays(pa.array(cut, pa.int32()), spans),
                "collapsed": pa.array([b" ".join(t).decode("utf-8", "replace") for t in texts], pa.string())}

    fields = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return with_found(docs, F.col(text), name, fields, lambda: search)
