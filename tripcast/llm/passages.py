"""Find byte strings that documents share, and remove all but the first document's copy.

Every string of ``length`` bytes contains an anchor: the short gram with the
smallest hash in it.  The strings around one anchor fill a window, and equal
windows meet where their anchor is dealt to.  A window that an earlier document
holds too is settled by its hash alone.  Of the others only those that share an
anchor have text moved: an enhanced suffix array over them gives the tree of
common-prefix intervals, and the intervals whose occurrences differ in the byte
to the left are the maximal repeats, each with all its occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.texts import slices, staged

#: Bytes of the grams among which anchors are chosen, 16 to 24.  Shorter ones give fewer anchors, which more strings share.
GRAM = 20
#: Turns in which a task sorts its suffixes, to bound its memory.
TURNS = 16
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Keeps the first 0 to 8 bytes of a number.
FIRST_BYTES = np.array([(1 << 64) - (1 << (64 - 8 * n)) for n in range(9)], dtype="uint64")
#: Stands for the byte before a suffix where occurrences differ in it or a window begins.
DIVERSE = -1


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each anchor its hash, the hash of its window, and the first start and number of the strings it stands for."""
    n = len(data) - length + 1
    if n < 1:
        none = np.zeros(0, dtype="int64")
        return none.view("uint64"), none, none, none
    b = data.astype("uint64")
    two = b[:-1] * np.uint64(257) + b[1:]
    four = two[:-2] * np.uint64(66051) + two[2:]
    eight = four[:-4] * MIX + four[4:]
    eight ^= eight >> np.uint64(31)
    grams = len(data) - GRAM + 1
    h = (eight[:grams] * MIX + eight[8:8 + grams]) * MIX + eight[GRAM - 8:GRAM - 8 + grams]
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    low = (h & ~np.uint64(0xFFFFFFFF)) | np.arange(grams, dtype="uint64")
    width, reach = length - GRAM + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    at = (low & np.uint64(0xFFFFFFFF)).astype("int64")
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    count = np.diff(np.r_[first, n])
    last = first + count + length - 1 - GRAM
    window = count.astype("uint64")
    for offset in range(0, 2 * length - GRAM, GRAM):
        window = (window ^ h[np.minimum(first + offset, last)]) * MIX
        window ^= window >> np.uint64(32)
    return h[at[first]], window.view("int64"), first, count


def by_eight(text: np.ndarray, beyond: int) -> np.ndarray:
    """At every place, and ``beyond`` places after the end, the number that the next eight bytes write."""
    padded = np.concatenate([text, np.zeros(beyond + 7, dtype="uint8")])
    eight = np.zeros(len(text) + beyond, dtype="uint64")
    for i in range(8):
        eight = (eight << np.uint64(8)) | padded[i:len(eight) + i]
    return eight


def suffix_array(eight: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes of given sizes, and the common prefix of each with the one before it."""
    blocks = [eight[starts + o] & FIRST_BYTES[np.clip(sizes - o, 0, 8)] for o in range(0, int(sizes.max(initial=0)), 8)]
    order = np.lexsort([sizes, *reversed(blocks)])
    common = np.zeros(len(order), dtype="int64")
    equal = np.ones(max(len(order) - 1, 0), dtype=bool)
    for block in blocks:
        block = block[order]
        differ = block[1:] ^ block[:-1]
        common[1:] += np.where(equal & (differ == 0), 8, 0)
        ends = np.flatnonzero(equal & (differ != 0))
        for n in range(1, 8):
            common[1 + ends] += differ[ends] >> np.uint64(64 - 8 * n) == 0
        equal &= differ == 0
    sizes = sizes[order]
    common[1:] = np.minimum(common[1:], np.minimum(sizes[1:], sizes[:-1]))
    return order, common


def maximal_repeats(common: np.ndarray, left: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, from, to): the suffix array's intervals of a common prefix of ``least`` or more that no byte extends.

    A scan with a stack visits the interval tree from its leaves; ``left`` is the byte before each suffix, or DIVERSE.
    """
    stack = []
    for i, (depth, byte) in enumerate(zip([*common[1:].tolist(), 0], left.tolist()), 1):
        begin = i - 1
        while stack and stack[-1][0] > depth:
            size, begin, seen = stack.pop()
            byte = byte if byte == seen else DIVERSE
            if byte == DIVERSE:
                yield size, begin, i
        if depth < least:
            continue
        if stack and stack[-1][0] == depth:
            if stack[-1][2] != byte:
                stack[-1][2] = DIVERSE
        else:
            stack.append([depth, begin, byte])


def repeated_before(order: np.ndarray, common: np.ndarray, left: np.ndarray, least: int) -> np.ndarray:
    """For each entry of a suffix array the longest maximal repeat there that a smaller ``order`` has too, or 0."""
    longest = np.zeros(len(order), dtype="int64")
    if not len(order):
        return longest
    # Most strings are only the inner part of a longer repeat: the same byte precedes all their occurrences.
    first = np.flatnonzero(common < least)
    spread = lambda x: np.minimum.reduceat(x, first) != np.maximum.reduceat(x, first)
    open_left = spread(left) | (np.minimum.reduceat(left, first) == DIVERSE)
    kept = np.flatnonzero(np.repeat(open_left & spread(order), np.diff(np.r_[first, len(order)])))
    order, found = order[kept], np.zeros(len(kept), dtype="int64")
    for size, begin, end in maximal_repeats(common[kept], left[kept], least):
        group = order[begin:end]
        again = group > group.min()
        found[begin:end][again] = np.maximum(found[begin:end][again], size)
    longest[kept] = found
    return longest


def repeated_spans(docs: DataFrame, key: str, order: str, text: str, length: int) -> DataFrame:
    """(key, starts, sizes): spans of each row made of strings that also start in a row of smaller ``order``.

    ``text`` is binary.  Rows with equal keys must be equal.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(order).alias("order"), F.col(text).alias("text"))
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(16, math.ceil(total / 16_000_000))

    def dealt(part: np.ndarray, row: np.ndarray, owners: pd.DataFrame, columns: dict[str, np.ndarray]) -> Iterator[tuple]:
        """What goes to each part: its columns, and the rows they come from with the number of entries of each."""
        by = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[by], np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(edges)):
            chosen = by[edges[p]:edges[p + 1]]
            own, entries = np.unique(row[chosen], return_counts=True)
            yield chosen, {"part": [p], "key": [owners["key"].to_numpy()[own]], "order": [owners["order"].to_numpy()[own]],
                           "entries": [entries.astype("int32")], **{name: [c[chosen]] for name, c in columns.items()}}

    def gathered(part: pd.DataFrame, *names: str) -> list[np.ndarray]:
        entries = np.concatenate(part["entries"].to_numpy())
        owners = [np.repeat(np.concatenate(part[c].to_numpy()), entries) for c in ("key", "order")]
        return [*owners, *[np.concatenate(part[c].to_numpy()) for c in names]]

    def by_key(key: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
        by = np.argsort(key, kind="stable")
        keys, edge = np.unique(key[by], return_index=True)
        lists = {n: pd.Series(np.split(c[by], edge[1:])[:len(keys)], dtype=object) for n, c in columns.items()}
        return pd.DataFrame({"key": keys, **lists})

    def list_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch, "text", 8_000_000):
                found = [anchors(np.frombuffer(t, dtype="uint8"), length) for t in part["text"]]
                anchor, window, first, count = (np.concatenate(x) for x in zip(*found))
                row = np.repeat(np.arange(len(part)), [len(x[0]) for x in found])
                columns = {"anchor": anchor.astype("uint32").view("int32"), "window": window,
                           "first": first.astype("int32"), "count": count.astype("int16")}
                for _, message in dealt((anchor >> np.uint64(32)) % np.uint64(parts), row, part, columns):
                    yield pd.DataFrame(message)

    def settle(part: pd.DataFrame) -> pd.DataFrame:
        """Windows that an earlier row has too (``anchor`` null), and those whose text must be compared."""
        columns = gathered(part, "anchor", "window", "first", "count")
        by = np.lexsort([columns[1], columns[3], columns[2]])
        key, order, anchor, window, first, count = (c[by] for c in columns)
        starts = np.r_[True, (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1])]
        earliest = order[np.flatnonzero(starts)][np.cumsum(starts) - 1]
        again = order > earliest
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        members = np.diff(np.r_[starts, len(anchor)])
        several = np.repeat(np.minimum.reduceat(earliest, starts) != np.maximum.reduceat(earliest, starts), members)
        told = again | several
        told = by_key(key[told], first=first[told], count=count[told], anchor=anchor[told], again=again[told])
        return told.assign(part=part["part"].iloc[0])

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch, "text", 4_000_000):
                row, into, first, count, anchor = [], [], [], [], []
                for at, open_windows in enumerate(part["windows"]):
                    for w in open_windows:
                        row.append(np.full(len(w["first"]), at))
                        into.append(np.full(len(w["first"]), w["part"]))
                        first.append(w["first"])
                        count.append(w["count"])
                        anchor.append(w["anchor"])
                row, into, first, count, anchor = (np.concatenate(x) for x in (row, into, first, count, anchor))
                size = part["text"].str.len().to_numpy()
                begin = (np.cumsum(size) - size)[row] + first
                texts = np.frombuffer(b"".join(part["text"]), dtype="uint8")
                columns = {"first": first, "count": count, "turn": (anchor % TURNS).astype("int16")}
                for chosen, message in dealt(into, row, part, columns):
                    size = count[chosen].astype("int64") + length - 1
                    at = np.repeat(begin[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())
                    yield pd.DataFrame({**message, "strings": [texts[at].tobytes()]})

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        columns = gathered(part, "first", "count", "turn")
        columns[3] = columns[3].astype("int64")
        size = columns[3] + length - 1
        columns.append(np.cumsum(size) - size)
        text = np.frombuffer(b"".join(part["strings"]), dtype="uint8")
        eight = by_eight(text, 2 * length)
        found = []
        for turn in np.unique(columns[4]):
            key, order, first, count, _, begin = (c[columns[4] == turn] for c in columns)
            inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            starts = np.repeat(begin, count) + inside
            suffixes, common = suffix_array(eight, starts, np.repeat(count, count) + length - 1 - inside)
            left = np.where(inside > 0, text[starts - 1].astype("int64"), DIVERSE)[suffixes]
            longest = repeated_before(np.repeat(order, count)[suffixes], common, left, length)
            again = suffixes[longest > 0]
            found.append((np.repeat(key, count)[again], (np.repeat(first, count) + inside)[again], longest[longest > 0]))
        key, starts, sizes = (np.concatenate(x) for x in zip(*found))
        return by_key(key, starts=starts.astype("int32"), sizes=sizes.astype("int32"))

    owners = "part int, key array<bigint>, order array<bigint>, entries array<int>, first array<int>, count array<smallint>"
    told = rows.mapInPandas(list_windows, f"{owners}, anchor array<int>, window array<bigint>").groupBy("part").applyInPandas(
        settle, "part int, key bigint, first array<int>, count array<smallint>, anchor array<int>, again array<boolean>")
    told = staged(told, "windows")
    where = lambda column, test: F.transform(F.filter(F.arrays_zip(column, "again"), lambda x: test(x["again"])), lambda x: x[column])
    settled = told.select("key", where("first", lambda x: x).alias("starts"),
                          F.transform(where("count", lambda x: x), lambda n: n + (length - 1)).alias("sizes"))
    asked = told.select("key", F.struct("part", *[where(c, lambda x: ~x).alias(c) for c in ("first", "count", "anchor")]).alias("window"))
    asked = asked.where(F.size("window.first") > 0).groupBy("key").agg(F.collect_list("window").alias("windows"))
    compared = rows.join(asked, "key").mapInPandas(cut_out, f"{owners}, turn array<smallint>, strings binary") \
                   .groupBy("part").applyInPandas(compare, "key bigint, starts array<int>, sizes array<int>")
    spans = settled.where(F.size("starts") > 0).unionAll(compared)
    return spans.groupBy("key").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "sizes")])


def remove_repeats(docs: DataFrame, key: str, text: str, length: int = 50) -> DataFrame:
    """Cut from every text, taken as UTF-8 bytes, what is covered by a string of ``length`` bytes that also starts in a
    document with a smaller key.

    One row per document: the key, ``kept`` (the bytes that remain, in order), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (unbroken removed runs).  Strings are judged on the input and never cross documents.  A null text is
    empty; a null key counts as larger than all others.  Documents with equal keys do not remove from one another.
    """
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("id"), whole.alias("text"), F.xxhash64(key, text).alias("key"),
                       F.coalesce(F.col(key).cast("bigint"), F.lit(2 ** 63 - 1)).alias("order"))
    spans = staged(repeated_spans(rows, "key", "order", "text", length), "repeats")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, starts, sizes in zip(batch["text"], batch["starts"], batch["sizes"]):
                edge = np.zeros(len(text) + 1, dtype="int64")
                if starts is not None:
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + sizes, -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept = np.frombuffer(text, dtype="uint8")[~gone].tobytes()
                out.append((kept, len(text), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum())))
            yield pd.concat([batch[["id"]].reset_index(drop=True),
                             pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])], axis=1)

    kind = docs.schema[key].dataType.simpleString()
    return rows.select("id", "text", "key").join(spans, "key", "left").select("id", "text", "starts", "sizes").mapInPandas(
        cut, f"id {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint").withColumnRenamed("id", key)
