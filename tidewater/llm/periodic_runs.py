"""Periodic runs: stretches of words that repeat themselves at least four times in a row.

A run with period q spans q words and at least three more copies of them; the last copy may be cut short.
The words of a text become numbers, and Re-Pair replaces the most frequent pair of neighbours by a new
symbol until no pair occurs twice.  Every run crosses the boundary between the two halves of some symbol,
or between two symbols that are left.  So runs are looked for at each symbol's boundary, once per symbol,
copied to all places where the symbol stands, and merged: a stretch inside a longer one with the same
period isn't maximal.

Only words near a repeated group of three can belong to a run, so most texts need no grammar at all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.llm.texts import utf8

#: A run has at least this many words, and at least this many times its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Periods below this are found by repeated pairs, longer ones by repeated groups of this many words.
GROUP = 8


class Grammar:
    """Re-Pair: ``rules[k]`` holds the two symbols that symbol ``-1 - k`` stands for."""

    def __init__(self, words: list[int]):
        self.symbols, self.rules = list(words), []
        n = len(words)
        self.following, self.before = list(range(1, n + 1)), list(range(-1, n - 1))
        self.places = defaultdict(set)
        for at in range(n - 1):
            self.places[words[at], words[at + 1]].add(at)
        self.queue = [(-len(p), pair) for pair, p in self.places.items() if len(p) > 1]
        heapify(self.queue)
        while self.queue:
            count, pair = heappop(self.queue)
            left = len(self.places.get(pair, ()))
            if left == -count:
                self._replace(pair)
            elif left > 1:
                heappush(self.queue, (-left, pair))
        at, self.top = 0, []
        while at < n:
            self.top.append((at, self.symbols[at]))
            at = self.following[at]

    def _replace(self, pair: tuple[int, int]) -> None:
        places = sorted(self.places.pop(pair))
        chosen, end = [], -1
        for at in places:  # of overlapping occurrences, as in a row of equal words, every second one
            if at != end:
                chosen.append(at)
                end = self.following[at]
        if len(chosen) < 2:
            return
        new = -1 - len(self.rules)
        self.rules.append(pair)
        symbols, following, before, changed = self.symbols, self.following, self.before, set()
        n = len(symbols)
        for at in chosen:
            second = following[at]
            after, prior = following[second], before[at]
            if prior >= 0:
                self.places[symbols[prior], symbols[at]].discard(prior)
                self.places[symbols[prior], new].add(prior)
                changed.add((symbols[prior], new))
            if after < n:
                self.places[symbols[second], symbols[after]].discard(second)
                self.places[new, symbols[after]].add(at)
                changed.add((new, symbols[after]))
                before[after] = at
            symbols[at], following[at] = new, after
        for p in changed:
            if len(self.places[p]) > 1:
                heappush(self.queue, (-len(self.places[p]), p))


class Repeats:
    """For each place, where the same few words stood before and stand next."""

    def __init__(self, words: list[int], size: int):
        n, last = len(words), {}
        self.size, self.earlier, self.later = size, [-1] * n, [-1] * n
        for at, group in enumerate(zip(*(words[k:] for k in range(size)))):
            if (old := last.get(group)) is not None:
                self.earlier[at], self.later[old] = old, at
            last[group] = at


class Crossing:
    """Finds the runs that cross a boundary of a text."""

    def __init__(self, words: list[int]):
        self.bytes = np.array(words, np.int32).tobytes()
        self.repeats = (Repeats(words, 2), 1, GROUP), (Repeats(words, GROUP), GROUP, len(words))

    def _same(self, a: int, b: int, size: int) -> bool:
        return self.bytes[4 * a:4 * (a + size)] == self.bytes[4 * b:4 * (b + size)]

    def _reach(self, a: int, b: int, room: int, back: bool = False) -> int:
        """How many words from ``a`` and ``b`` on are equal, ``room`` at most; ``back`` reads those before."""
        done, size = 0, 8
        while size and done < room:
            size = min(size, room - done)
            shift = -done - size if back else done
            if self._same(a + shift, b + shift, size):
                done, size = done + size, 2 * size
            else:
                size //= 2
        return done

    def runs(self, low: int, at: int, high: int) -> Iterator[tuple[int, int, int]]:
        """``start, end, period`` of runs in ``low:high`` with words on both sides of ``at``.

        A run has two whole periods on one side of the boundary, so the words next to the boundary occur
        again one period away from it.  If a known period covers a longer one and itself, the longer one
        is a multiple of it and isn't tried.
        """
        for left, room in (True, at - low), (False, high - at):
            covered = 0
            for repeats, least, most in self.repeats:
                here = at - repeats.size if left else at
                if room < repeats.size:
                    continue
                chain, place = repeats.earlier if left else repeats.later, here
                while True:
                    place = chain[place]
                    period = abs(here - place)
                    if place < 0 or period >= most or 2 * period > room:
                        break
                    first = at - 2 * period if left else at
                    if period < least or period <= covered or not self._same(first, first + period, period):
                        continue
                    first += period if left else 0
                    start = first - self._reach(first, first + period, first - low, back=True)
                    end = first + period + self._reach(first, first + period, high - first - period)
                    covered = max(covered, (at - start if left else end - at) - period)
                    if start < at < end and end - start >= max(LEAST_WORDS, LEAST_TIMES * period):
                        yield start, end, period


def _zones(words: list[int]) -> list[tuple[int, int]]:
    """Stretches outside which no run can lie.

    All groups of three words in a run have occurred before, but for the first period's.  A row of m such
    groups therefore belongs to a period of (m + 2) / 3 words at most.
    """
    seen, zones, start, at = set(), [], None, -1
    for at, group in enumerate(zip(words, words[1:], words[2:])):
        if group in seen:
            start = at if start is None else start
        else:
            seen.add(group)
            if start is not None and at - start >= 3:
                zones.append((start, at))
            start = None
    if start is not None and at + 1 - start >= 3:
        zones.append((start, at + 1))
    merged = []
    for start, end in zones:
        start, end = max(0, start - (end - start + 2) // 3), end + 2
        while merged and merged[-1][1] > start:
            start = min(start, merged.pop()[0])
        merged.append((start, end))
    return merged


def _runs_of_zone(words: list[int]) -> set[tuple[int, int, int]]:
    """``start, end, period`` of all runs, with parts of them and with multiples of their periods."""
    grammar, crossing = Grammar(words), Crossing(words)
    sizes: list[int] = []

    def size(symbol: int) -> int:
        return 1 if symbol >= 0 else sizes[-1 - symbol]

    for first, second in grammar.rules:
        sizes.append(size(first) + size(second))

    def parts(at: int, symbol: int) -> list[tuple[int, int]]:
        first, second = grammar.rules[-1 - symbol]
        return [(at, first), (at + size(first), second)]

    place, stack = {}, list(grammar.top)
    while stack:
        at, symbol = stack.pop()
        if symbol < 0 and symbol not in place:
            place[symbol] = at
            stack += parts(at, symbol)
    own, holds = {}, set()
    for symbol in range(-1, -1 - len(sizes), -1):
        at = place[symbol]
        (_, first), (middle, second) = parts(at, symbol)
        own[symbol] = [(s - at, e - at, p) for s, e, p in crossing.runs(at, middle, at + size(symbol))]
        if own[symbol] or first in holds or second in holds:
            holds.add(symbol)

    found = {run for at, _ in grammar.top[1:] for run in crossing.runs(0, at, len(words))}
    stack = list(grammar.top)
    while stack:
        at, symbol = stack.pop()
        if symbol in holds:
            found.update((at + s, at + e, p) for s, e, p in own[symbol])
            stack += parts(at, symbol)
    return found


def runs(words: list) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs of a text's words, by start and then period.

    A run can't be extended by a neighbouring word, and its period is its smallest.
    """
    number, found = {}, []
    numbers = [number.setdefault(w, len(number)) for w in words]
    for low, high in _zones(numbers):
        smallest = {}
        for start, end, period in _runs_of_zone(numbers[low:high]):
            smallest[start, end] = min(period, smallest.get((start, end), period))
        reach = {}
        for (start, end), period in sorted(smallest.items(), key=lambda x: (x[0][0], -x[0][1])):
            if end > reach.get(period, -1):  # else it lies in a longer run
                reach[period] = end
                found.append((low + start, end - start, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list, found: list[tuple[int, int, int]]) -> list:
    """The words without those that only repeat: in each run, all after its first period."""
    if not found:
        return words
    edges = [0] * (len(words) + 1)
    for start, length, period in found:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [w for w, inside in zip(words, accumulate(edges)) if not inside]


RUNS = pa.struct([("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                  ("collapsed", pa.string())])


def repeated_runs(text: Column | str) -> Column:
    """A struct of ``runs`` (``start``, ``length`` and ``period`` in words) and ``collapsed`` for each text.

    Words are separated by blanks, tabs and line breaks.  ``collapsed`` is the text without repetitions,
    its words joined by one blank.  Null and empty texts have no runs and an empty ``collapsed``.
    """

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for value in utf8(texts):
                words = value.split()
                found = runs(words)
                out.append({"runs": [dict(zip(("start", "length", "period"), r)) for r in found],
                            "collapsed": b" ".join(collapsed(words, found)).decode()})
            yield pa.array(out, RUNS)

    return find(text)
