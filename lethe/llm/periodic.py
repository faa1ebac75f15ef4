"""Runs of periodically repeated words, found on a grammar of the texts.

A run is a stretch of words with smallest period q that is at least `max(SHORTEST, REPEATS * q)` words long and that no
neighbouring word extends. Many texts are searched together:

1. Re-Pair: repeated pairs of neighbouring symbols become one new symbol, the most frequent ones first, until no pair
   repeats. A round replaces all pairs at once that are more frequent than the pairs they overlap with; frequencies are
   compared by powers of two and ties settled at random, which keeps the rounds few. What is left of each text is paired
   up evenly, so that every text is one symbol in the end.
2. A run lies in some symbol's text across the boundary of its two parts. For every symbol these runs are looked for
   once, however often it occurs: one part holds the period twice, so equal neighbouring blocks at the boundary show all
   possible periods.
3. The derivation of the texts tells where each symbol with runs occurs. Of the intervals found there, those that lie in
   another one of the same period are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lethe.llm.shingles import mixed, powers

#: A run has at least so many words, and its period so many times.
SHORTEST, REPEATS = 6, 4
#: Words that are searched together, and possible periods that are tried together; they bound a task's memory.
CHUNK_WORDS, CHUNK_PERIODS = 200_000, 1_000_000
_BASE = 0x9E3779B97F4A7C15


@dataclass
class Grammar:
    """Rules, and each text's symbol. Rule i makes symbol `words + i` of the symbols left[i] and right[i].

    begin, middle and end are the places of the two parts where the rule was first used. `rounds` has the number of rules
    after each round; the parts of a rule come from earlier rounds.
    """

    words: int
    left: np.ndarray
    right: np.ndarray
    begin: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    rounds: list[int]
    roots: np.ndarray


def every_second(chosen: np.ndarray) -> np.ndarray:
    """Of neighbouring chosen places the first, third and so on."""
    place = np.arange(len(chosen))
    opens = chosen & ~np.append(False, chosen[:-1])
    return chosen & ((place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0)


def frequent_pairs(symbols: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the pairs that begin at the given places: where to replace one, each place's pair and which ones repeat."""
    different, which, counts = np.unique(symbols[places] * (symbols.max() + 1) + symbols[places + 1], return_inverse=True, return_counts=True)
    order = np.lexsort((mixed(different.astype(np.uint64)), np.frexp(counts)[1]))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    rank[counts < 2] = 0
    weight = np.zeros(len(symbols) + 2, np.int64)
    weight[places + 1] = own = rank[which]
    best = np.zeros(len(symbols), bool)
    best[places] = (own > 0) & (own >= weight[places]) & (own >= weight[places + 2])
    return every_second(best), which, own > 0


def grammar(words: np.ndarray, offsets: np.ndarray) -> Grammar:
    """A grammar of all texts. words: word numbers of the texts one after the other; offsets: where texts begin and end."""
    n = int(words.max(initial=-1)) + 1
    symbols, at = words.astype(np.int64), np.arange(len(words))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    parts, rounds = [[np.empty(0, np.int64)] * 5], [0]
    live = np.ones(len(words), bool)  # a pair of old symbols that does not repeat never will
    while (joined := np.append(text[1:] == text[:-1], False)[: len(text)]).any():
        places = np.flatnonzero(live & joined)
        if len(places):
            chosen, pair, repeats = frequent_pairs(symbols, places)
            live[places] = repeats
            pair, places = pair[chosen[places]], np.flatnonzero(chosen)
            if not len(places):
                continue
            live[places] = live[np.maximum(places - 1, 0)] = True
        else:
            places = pair = np.flatnonzero(every_second(joined))
            live[:] = False
        _, first, which = np.unique(pair, return_index=True, return_inverse=True)
        until, first = np.append(at[1:], len(words)), places[first]
        parts.append([symbols[first], symbols[first + 1], at[first], at[first + 1], until[first + 1]])
        symbols[places] = n + rounds[-1] + which
        rounds.append(rounds[-1] + len(first))
        keep = np.ones(len(symbols), bool)
        keep[places + 1] = False
        symbols, at, text, live = symbols[keep], at[keep], text[keep], live[keep]
    roots = np.full(len(offsets) - 1, -1)
    roots[text] = symbols
    return Grammar(n, *map(np.concatenate, zip(*parts)), rounds, roots)


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements are equal before the first different one."""
    done, width = 0, 64
    while done < len(a):
        other = np.flatnonzero(a[done : done + width] != b[done : done + width])
        if len(other):
            return done + int(other[0])
        done, width = done + width, 2 * width
    return len(a)


def periods_at(words: np.ndarray, g: Grammar) -> np.ndarray:
    """Rows (rule, place, period): the period may hold twice on one side of the rule's boundary, from the place on."""
    size, factors = g.end - g.begin, powers(_BASE, len(words) + 1)
    known = np.append(np.uint64(0), np.cumsum(mixed(words.astype(np.uint64)) * factors[:-1]))
    found = [np.empty((0, 3), np.int64)]
    for after in (True, False):
        side = g.end - g.middle if after else g.middle - g.begin
        most = np.where(size >= SHORTEST, np.minimum(side // 2, size // REPEATS), 0)
        rules = np.flatnonzero(most)
        cuts = np.flatnonzero(np.diff(np.cumsum(most[rules]) // CHUNK_PERIODS)) + 1
        for some in np.split(rules, cuts):
            rule = np.repeat(some, most[some])
            period = np.arange(len(rule)) - np.repeat(np.cumsum(most[some]) - most[some], most[some]) + 1
            middle = g.middle[rule]
            # The run also holds the word on the boundary's other side.
            other = middle - 1 if after else middle - period
            good = np.flatnonzero(words[other] == words[other + period])
            rule, period, middle = rule[good], period[good], middle[good]
            start = middle if after else middle - 2 * period
            good = np.flatnonzero((words[start] == words[start + period]) & (words[start + period - 1] == words[start + 2 * period - 1]))
            rule, period, start = rule[good], period[good], start[good]
            one, two = known[start + period] - known[start], known[start + 2 * period] - known[start + period]
            good = one * factors[period] == two
            found.append(np.stack([rule[good], start[good], period[good]], 1))
    return np.concatenate(found)


def crossing_runs(words: np.ndarray, g: Grammar) -> np.ndarray:
    """Rows (rule, start, end, period): the runs across each rule's boundary, as places where the rule was first used."""
    found, last, covered = [], None, (0, 0)
    rows = periods_at(words, g)
    before = rows[:, 1] < g.middle[rows[:, 0]]
    for rule, start, period, side in zip(*rows[order := np.lexsort((rows[:, 2], before, rows[:, 0]))].T.tolist(), before[order].tolist()):
        if (rule, side) != last:
            last, covered = (rule, side), (0, 0)
        if covered[0] <= start and start + 2 * period <= covered[1]:
            continue  # a multiple of a period that was found
        begin, end = g.begin[rule], g.end[rule]
        right = agreement(words[start : end - period], words[start + period : end])
        left = agreement(words[begin:start][::-1], words[begin + period : start + period][::-1])
        run = start - left, start + right + period
        if right >= period:
            covered = run
            if run[1] - run[0] >= max(SHORTEST, REPEATS * period):
                found.append((rule, *run, period))
    return np.array(found, np.int64).reshape(-1, 4)


def find_runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows (start, end, period), by start and then period: the runs of all texts, as places among all words."""
    g = grammar(words, offsets)
    runs = crossing_runs(words, g)
    if not len(runs):
        return runs[:, 1:]
    # Runs of each rule lie together, as rules come in order.
    first, last = (np.searchsorted(runs[:, 0], np.arange(len(g.left)), side) for side in ("left", "right"))
    useful = np.append(np.zeros(g.words, bool), last > first)
    for a, b in zip(g.rounds, g.rounds[1:]):
        useful[g.words + a : g.words + b] |= useful[g.left[a:b]] | useful[g.right[a:b]]
    texts = np.flatnonzero(g.roots >= 0)
    symbol, place, found = g.roots[texts], offsets[texts], []
    while len(symbol):
        some = useful[symbol]
        rule, place = symbol[some] - g.words, place[some]
        n = last[rule] - first[rule]
        which = np.arange(n.sum()) + np.repeat(first[rule] - np.cumsum(n) + n, n)
        moved = np.repeat(place - g.begin[rule], n)
        found.append(np.stack([runs[which, 1] + moved, runs[which, 2] + moved, runs[which, 3]], 1))
        symbol, place = np.append(g.left[rule], g.right[rule]), np.append(place, place + g.middle[rule] - g.begin[rule])
    start, end, period = np.concatenate(found).T
    order = np.lexsort((-end, start, period))
    reach = period[order] * (len(words) + 1) + end[order]
    kept = order[reach > np.append(-1, np.maximum.accumulate(reach)[:-1])]
    return np.stack([start, end, period], 1)[kept[np.lexsort((period[kept], start[kept]))]]


def chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """All batches' lists in slices of about CHUNK_WORDS words; a longer list is a slice of its own."""
    for lists in batches:
        sizes = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(lists):
            end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + CHUNK_WORDS, "right")))
            yield lists.slice(start, end - start)
            start = end


def collapse(words: Column) -> Column:
    """struct<runs: array<struct<start, length, period>>, kept: array<string>> of an array of words.

    Runs come by start and then period; start counts words from 0. `kept` has the words without those that any run contains
    after its first period. A null array counts as empty; null words are equal to each other.
    """

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,kept:array<string>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in chunks(batches):
            flat = lists.flatten()
            offsets = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))).astype(np.int64)
            numbers = flat.dictionary_encode("encode").indices.to_numpy(zero_copy_only=False).astype(np.int64)
            start, end, period = find_runs(numbers, offsets).T
            change = np.bincount(start + period, minlength=len(flat) + 1) - np.bincount(end, minlength=len(flat) + 1)
            kept = np.cumsum(change)[:-1] == 0
            bounds = np.searchsorted(start, offsets)
            own = start - offsets[np.searchsorted(offsets, start, "right") - 1]
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (own, end - start, period)], ["start", "length", "period"])
            rest = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept))[offsets], pa.int32()), flat.filter(pa.array(kept)))
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), rest], ["runs", "kept"])

    return found(words)
