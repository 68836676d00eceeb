"""Benchmark passages in documents, found by shared q-grams and verified by alignment."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLANE = 0x10000
LETTER = np.array([chr(i).isalnum() for i in range(PLANE)])
LOWER = np.array([ord(c) if len(c := chr(i).lower()) == 1 else i for i in range(PLANE)], np.uint32)
BITS = 22  # size of the bitmap that discards most q-grams of a document at once
RUN, PERIODS = 20, 100  # where up to PERIODS letters repeat for long, the repeats are cut to about RUN letters
PAIRS = 4_000_000  # matching q-grams looked at together; a text with more is searched in overlapping halves
WINDOWS = 4_096  # windows looked at or aligned together
SHORT = 4  # letters of the q-grams that a window is checked by before it is aligned
BLANK = 2**32 - 1  # no letter
FACTOR = 0x9E3779B97F4A7C15  # of the q-gram hash


@dataclass(frozen=True)
class LeakRule:
    """A leak is a stretch of `window` letters of an item, or a whole shorter item, with few edits.

    The q-gram lemma: an alignment with k edits keeps at least
    m - q + 1 - k * q of a window's q-grams, all on k + 1 neighbouring diagonals.
    """

    q: int = 10
    window: int = 100
    edit_rate: float = 0.08

    def edits(self, length: int) -> int:
        """Edit budget of a window: its share, but never so much that the lemma says nothing."""
        return max(0, min(math.floor(self.edit_rate * length), (length - self.q) // self.q))

    def least_shared(self, length: int) -> int:
        return length - self.q + 1 - self.edits(length) * self.q


def letters(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits of a text, and the position of each in the text."""
    points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    base = np.minimum(points, PLANE - 1)
    place = np.flatnonzero(LETTER[base] | (points >= PLANE))
    return np.where(points < PLANE, LOWER[base], points)[place], place


def _repeating(chars: np.ndarray) -> np.ndarray:
    """Distances at which letters may repeat for longer than RUN; most texts have none.

    Half of RUN letters are compared at every half of RUN, so each such repeat is met.
    """
    step = RUN // 2
    hashed = qgrams(chars, step)
    near = np.lib.stride_tricks.sliding_window_view(np.concatenate([hashed[1:], np.zeros(PERIODS, np.uint64)]), PERIODS)[::step]
    found, own = np.zeros(PERIODS, bool), hashed[::step, None]
    for start in range(0, len(own), WINDOWS):
        found |= (near[start : start + WINDOWS][: len(own) - start] == own[start : start + WINDOWS]).any(axis=0)
    return np.flatnonzero(found[: max(0, len(chars) - 1)]) + 1


def cut_repeats(chars: np.ndarray, place: np.ndarray, spare: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Letters without the bulk of long repeats such as "aaaa" or a line said again and again, which match each other everywhere.

    Whole repeats are cut, so that the rest still repeats up to what follows.
    ``spare`` repeats more are left in a text, for items that begin within one.
    """
    periods = _repeating(chars)
    while len(periods):
        period = int(periods[0])
        breaks = np.concatenate([[-1], np.flatnonzero(chars[period:] != chars[:-period]), [len(chars) - period]])
        runs, most = np.diff(breaks) - 1, RUN + spare * period
        long = np.flatnonzero(runs >= most + period)
        if len(long):
            kept = np.ones(len(chars), bool)
            for start, run in zip((breaks[long] + 1 + period).tolist(), runs[long].tolist(), strict=True):
                kept[start : start + (run - most) // period * period] = False
            chars, place = chars[kept], place[kept]
            periods = _repeating(chars)
        periods = periods[periods > period]
    return chars, place


def qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of every q consecutive letters."""
    if len(chars) < q:
        return np.empty(0, np.uint64)
    one = hashed = chars.astype(np.uint64)
    size = 1
    for bit in f"{q:b}"[1:]:  # from one letter, by doubling, to q
        hashed = hashed[:-size] * np.uint64(pow(FACTOR, size, 2**64)) + hashed[size:]
        size *= 2
        if bit == "1":
            hashed = hashed[:-1] * np.uint64(FACTOR) + one[size:]
            size += 1
    return hashed ^ (hashed >> np.uint64(32))


class PassageIndex:
    """Q-grams of a block of benchmark items, by their position in all items laid end to end.

    At least a window's length of nothing lies between two items, so no window
    spans both. Items with fewer letters than a q-gram are kept apart, by length.
    """

    def __init__(self, items: Iterable[tuple[int, str | None]], rule: LeakRule):
        self.rule = rule
        self.short: dict[int, dict[bytes, list[int]]] = {}
        ids, sizes, begins, laid = [], [], [], []
        grams, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        self.size = 0
        for item, text in items:
            chars, _ = cut_repeats(*letters(text))
            if len(chars) >= rule.q:
                # starts are multiples of the band width, so equal passages of different items get equal diagonals
                step = rule.edits(min(len(chars), rule.window)) + 1
                begin = -(-self.size // step) * step
                laid.append(np.full(begin - self.size, BLANK, np.uint32))
                laid += [chars, np.full(rule.window, BLANK, np.uint32)]
                hashed = qgrams(chars, rule.q)
                grams.append(hashed)
                places.append(begin + np.arange(len(hashed)))
                begins.append(begin)
                ids.append(item)
                sizes.append(len(chars))
                self.size = begin + len(chars) + rule.window
            elif len(chars):
                self.short.setdefault(len(chars), {}).setdefault(chars.astype(np.uint32).tobytes(), []).append(item)
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.grams, self.places = every[order], np.concatenate(places)[order]
        self.letters = np.concatenate([np.empty(0, np.uint32), *laid]).astype(np.uint32)
        self.ids, self.sizes, self.begins = (np.array(v, np.int64) for v in (ids, sizes, begins))
        self.seen = np.zeros(1 << BITS, bool)
        self.seen[(self.grams & np.uint64((1 << BITS) - 1)).astype(np.int64)] = True
        self.length = np.minimum(self.sizes, rule.window)
        self.budget = np.array([rule.edits(m) for m in self.length.tolist()], np.int64)
        self.least = np.array([rule.least_shared(m) for m in self.length.tolist()], np.int64)

    def shares(self, chars: np.ndarray) -> bool:
        """Whether a text has any q-gram of an item."""
        hashed = qgrams(chars, self.rule.q)
        hashed = hashed[self.seen[(hashed & np.uint64((1 << BITS) - 1)).astype(np.int64)]]
        return bool(len(self.grams)) and bool((np.take(self.grams, np.searchsorted(self.grams, hashed), mode="clip") == hashed).any())

    def regions(self, chars: np.ndarray, offset: int = 0) -> Iterator[tuple[np.ndarray, ...]]:
        """Runs of windows that share enough q-grams with a text on neighbouring diagonals.

        Gives arrays of the item's number, the first and last start of a window in
        the item, and the first diagonal (position in the text less that in the item).
        """
        hashed = qgrams(chars, self.rule.q)
        at = np.flatnonzero(self.seen[(hashed & np.uint64((1 << BITS) - 1)).astype(np.int64)])
        first = np.searchsorted(self.grams, hashed[at], "left")
        count = np.searchsorted(self.grams, hashed[at], "right") - first
        if not count.sum():
            return
        if count.sum() > PAIRS and len(chars) > 8 * self.rule.window:
            half = len(chars) // 2
            yield from self.regions(chars[: half + 2 * self.rule.window], offset)
            yield from self.regions(chars[half:], offset + half)
            return
        place = self.places[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        item = np.searchsorted(self.begins, place, "right") - 1
        band = (np.repeat(at, count) - place) // (self.budget[item] + 1) + self.size + 1  # always positive
        # each band is taken with the next one, so any k + 1 neighbouring diagonals lie within one pair
        shared = band * self.size + place
        shared = np.sort(np.concatenate([shared, shared - self.size]))
        place = shared % self.size
        item = np.searchsorted(self.begins, place, "right") - 1
        last = np.arange(len(shared)) + self.least[item] - 1
        reach = self.length[item] - self.rule.q  # from the first q-gram of a window to its last
        enough = np.flatnonzero((last < len(shared)) & (np.take(shared, last, mode="clip") - shared <= reach))
        if not len(enough):
            return
        item, band = item[enough], shared[enough] // self.size
        begin = self.begins[item] + band * self.size
        final = begin + self.sizes[item] - self.length[item]
        low, high = np.maximum(begin, shared[last[enough]] - reach[enough]), np.minimum(final, shared[enough])
        cut = np.flatnonzero(low[1:] > high[:-1] + 1) + 1
        i, j = np.concatenate([[0], cut]), np.concatenate([cut - 1, [len(low) - 1]])
        diagonal = (band[i] - self.size - 1) * (self.budget[item[i]] + 1) + self.begins[item[i]]
        yield item[i], low[i] - begin[i], high[j] - begin[j], diagonal + offset

    def likely(self, w: int, first: int, last: int, text: np.ndarray, diagonal: int) -> np.ndarray:
        """Which windows of an item, from first to last, keep enough short q-grams on the diagonals they are aligned on.

        ``text`` has a blank before and after it.
        """
        length, budget = int(self.length[w]), int(self.budget[w])
        begin, size = int(self.begins[w]) + first, last - first + length
        near = np.arange(diagonal + first - budget + 1, diagonal + first + 3 * budget + 2 + size + 1)
        near = np.lib.stride_tricks.sliding_window_view(np.take(text, near, mode="clip"), 4 * budget + 3)[:size]
        equal = near == self.letters[begin : begin + size, None]
        grams = size - SHORT + 1
        kept = np.logical_and.reduce([equal[i : i + grams] for i in range(SHORT)]).any(axis=1)
        total = np.concatenate([[0], np.cumsum(kept)])
        span = length - SHORT + 1
        return total[span:] - total[:-span] >= span - SHORT * budget


def _between_blanks(text: np.ndarray) -> np.ndarray:
    return np.concatenate([[BLANK], text, [BLANK]]).astype(np.uint32)  # matches no letter outside the text


def window_edits(windows: np.ndarray, text: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """For every row of letters, fewest edits that turn it into a piece of the text on the diagonals from its start to start + width.

    ``text`` has a blank before and after it.
    """
    count, length = windows.shape
    near = np.take(text, np.arange(1, length + width + 1)[:, None] + starts, mode="clip")  # a column for each window
    offsets = np.arange(width + 1, dtype=np.int32)[:, None]
    cost = np.zeros((width + 1, count), np.int32)
    for i, letter in enumerate(np.ascontiguousarray(windows.T)):
        step = cost + (near[i : i + width + 1] != letter)
        np.minimum(step[:-1], cost[1:] + 1, out=step[:-1])
        cost = np.minimum.accumulate(step - offsets, axis=0) + offsets
    return cost.min(axis=0)


def banded_edits(pattern: np.ndarray, text: np.ndarray, start: int, width: int) -> int:
    """Fewest edits that turn the pattern into a piece of the text on diagonals start to start + width."""
    return int(window_edits(pattern[None], _between_blanks(text), np.array([start]), width)[0])


def _short_items(chars: np.ndarray, place: np.ndarray, index: PassageIndex) -> Iterator[tuple[int, int, int]]:
    """Items shorter than a q-gram that stand in a text as whole words: item, start, end."""
    gap = np.concatenate([[True], np.diff(place) > 1, [True]])[: len(place) + 1]  # a word begins here, or ended just before
    for length, items in index.short.items():
        for i in np.flatnonzero(gap[: max(0, len(chars) - length + 1)] & gap[length:]).tolist():
            for item in items.get(chars[i : i + length].astype(np.uint32).tobytes(), ()):
                yield item, int(place[i]), int(place[i + length - 1]) + 1


class _Found:
    """The windows of items found in one text, and the places to look at together."""

    def __init__(self, chars: np.ndarray, place: np.ndarray, index: PassageIndex):
        self.text, self.place, self.index = _between_blanks(chars), place, index
        self.known: dict[int, np.ndarray] = {}  # by item, the windows found so far
        self.spans: dict[int, tuple[int, int, int]] = {}
        self.waiting: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def look(self, w: int, low: int, high: int, diagonal: int) -> None:
        """Note the likely windows of a region that were not found elsewhere in the text."""
        known = self.known.setdefault(w, np.zeros(int(self.index.sizes[w]), bool))
        for first in range(low, high + 1, WINDOWS):
            last = min(first + WINDOWS - 1, high)
            if not known[first : last + 1].all():
                starts = first + np.flatnonzero(self.index.likely(w, first, last, self.text, diagonal) & ~known[first : last + 1])
                self.waiting.append((np.full(len(starts), w), starts, diagonal + starts))
                self.size += len(starts)
            if self.size >= WINDOWS:
                self.align()

    def align(self) -> None:
        """Align the windows noted. Those of the same letters at the same place are aligned once, whatever their items."""
        if not self.size:
            return
        index = self.index
        items, starts, places = (np.concatenate(v) for v in zip(*self.waiting, strict=True))
        self.waiting, self.size = [], 0
        for length in np.unique(index.length[items]).tolist():
            same = np.flatnonzero(index.length[items] == length)
            item, start, at, budget = items[same], starts[same], places[same], index.rule.edits(length)
            rows = np.lib.stride_tricks.sliding_window_view(index.letters, length)[index.begins[item] + start]
            weights = np.random.default_rng(length).integers(1, 2**63, length + 1, np.uint64) | np.uint64(1)
            key = rows.astype(np.uint64) @ weights[1:] + at.astype(np.uint64) * weights[0]
            _, one, which = np.unique(key, return_index=True, return_inverse=True)
            edits = window_edits(rows[one], self.text, at[one] - budget, 4 * budget + 2)[which]
            hits = np.flatnonzero(edits <= budget)
            hits = hits[np.argsort(item[hits], kind="stable")]
            for group in np.split(hits, np.flatnonzero(np.diff(item[hits])) + 1) if len(hits) else ():
                w = int(item[group[0]])
                self.known[w][start[group]] = True
                first, last = np.clip([at[group].min(), at[group].max() + length + 2 * budget], 0, len(self.place) - 1)
                self.add(int(index.ids[w]), int(self.place[first]), int(self.place[last]) + 1, int(edits[group].min()))

    def add(self, item: int, start: int, end: int, edits: int) -> None:
        a, b, e = self.spans.get(item, (start, end, edits))
        self.spans[item] = (min(a, start), max(b, end), min(e, edits))


def leaks_in(text: str | None, index: PassageIndex) -> dict[int, tuple[int, int, int, int]]:
    """For each item found in a text: start, end (code points), fewest edits of a window, windows found."""
    chars, place = letters(text)
    short = list(_short_items(chars, place, index)) if index.short else []
    if not short and not index.shares(chars):
        return {}
    found = _Found(*cut_repeats(chars, place, spare=1), index)
    for regions in index.regions(found.text[1:-1]):
        for region in zip(*(v.tolist() for v in regions), strict=True):
            found.look(*region)
    found.align()
    windows: dict[int, int] = {}
    for w, known in found.known.items():
        item = int(index.ids[w])
        windows[item] = windows.get(item, 0) + int(known.sum())
    for item, first, end in short:
        found.add(item, first, end, 0)
    return {item: (*span, windows.get(item) or 1) for item, span in found.spans.items()}


def find_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule(), block_chars: int = 5_000_000) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    docs: doc_id, text. benchmark: item_id, text. Returns one row per document
    and item: doc_id, item_id, start and stop (code points around the passage,
    a few letters wide), edits (of the best window) and n_windows (starts in the
    item from which a whole window is found). Case, white space and punctuation
    don't matter, and long repeats of a few letters count as short ones. Whole
    texts are searched; of a window that occurs again, one place is enough. Null and empty texts hold nothing; items with fewer letters
    than a q-gram are found where they stand as whole words; repeated rows are
    found alike.

    The benchmark is taken in blocks of at most about `block_chars` characters.
    Each block's index goes to the executors, and the documents stay in place.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(total / block_chars) or 1
    found = None
    for block in range(blocks):
        index = PassageIndex(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toLocalIterator(), rule)

        def run(batches: Iterator[pd.DataFrame], index: PassageIndex = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(d, item, *hit) for d, text in zip(batch["doc_id"], batch["text"], strict=True) for item, hit in leaks_in(text, index).items()]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "stop", "edits", "n_windows"])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, item_id long, start long, stop long, edits long, n_windows long")
        found = part if found is None else found.unionByName(part)
    return found
