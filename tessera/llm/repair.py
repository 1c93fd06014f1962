"""Periodic runs of a sequence, found on its Re-Pair grammar.

Re-Pair replaces the most frequent pair of neighbours by a new symbol until no
pair repeats. Every run crosses the middle of exactly one smallest node of the
derivation tree, so it is enough to look once at the middle of each symbol and
to copy what is found to all places that derive from it.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush

LEAST_WORDS, LEAST_PERIODS = 6, 4
Run = tuple[int, int, int]  # start, length, period


def grammar(ids: list[int]) -> list[tuple[int, int]]:
    """Rules ``left, right`` of a sequence; the last one derives all of it.

    Symbols below ``max(ids) + 1`` are the sequence's own, rule ``i`` is the
    symbol ``i`` above that. Of equally frequent pairs the oldest goes first,
    which keeps the tree shallow; what no longer repeats is paired up level by
    level.
    """
    n, first = len(ids), max(ids) + 1
    symbols, after, before = list(ids), list(range(1, n + 1)), list(range(-1, n - 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for i, pair in enumerate(zip(ids, ids[1:])):
        places[pair].add(i)
    queue = [(-len(at), age, pair) for age, (pair, at) in enumerate(places.items()) if len(at) > 1]
    heapify(queue)
    age, rules = len(places), []
    while queue:
        count, old, pair = heappop(queue)
        at = places.get(pair, ())
        if len(at) != -count:
            if len(at) > 1:
                heappush(queue, (-len(at), old, pair))
            continue
        left, right = pair
        new, touched = first + len(rules), {}
        rules.append(pair)
        for i in sorted(at):
            j = after[i]
            if symbols[i] != left or j == n or symbols[j] != right:
                continue  # its neighbour was taken by the occurrence before
            if (p := before[i]) >= 0:
                places[symbols[p], left].discard(p)
                places[symbols[p], new].add(p)
                touched[symbols[p], new] = None
            if (q := after[j]) < n:
                places[right, symbols[q]].discard(j)
                places[new, symbols[q]].add(i)
                touched[new, symbols[q]] = None
                before[q] = i
            symbols[i], symbols[j], after[i] = new, -1, q
        del places[pair]
        for fresh in touched:
            if len(places[fresh]) > 1:
                heappush(queue, (-len(places[fresh]), age, fresh))
                age += 1
    level = [s for s in symbols if s >= 0]
    while len(level) > 1:
        pairs = list(zip(level[::2], level[1::2]))
        odd = level[len(pairs) * 2 :]
        level = [first + len(rules) + i for i in range(len(pairs))] + odd
        rules += pairs
    return rules


def _agreement(pattern: list[int], limit: int) -> list[int]:
    """For each of the first places, how far the sequence from there on agrees with its start."""
    n, out, begin, end = len(pattern), [len(pattern)], 0, 0
    for i in range(1, min(limit, n)):
        size = min(end - i, out[i - begin]) if i < end else 0
        while i + size < n and pattern[size] == pattern[i + size]:
            size += 1
        if i + size > end:
            begin, end = i, i + size
        out.append(size)
    return out


def crossing(word: list[int], middle: int) -> set[Run]:
    """Runs of a sequence that hold the words on both sides of its middle."""
    found = set()
    for own, cut, turned in ((word, middle, False), (word[::-1], len(word) - middle, True)):
        # a whole period stands right of the cut; turned round, left of it
        most = min(len(own) // LEAST_PERIODS, len(own) - cut)
        onward = _agreement(own[cut:], most + 1) + [0]
        left = own[:cut][::-1]
        back = _agreement([*left, -1, *own[: cut + most][::-1]], len(left) + 1 + most)
        for period in range(1, most + 1):
            reach = back[len(left) + 1 + most - period]
            length = reach + period + onward[period]
            if reach and length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                start = cut - reach
                found.add((len(own) - start - length if turned else start, length, period))
    return found


def runs(ids: list[int]) -> list[Run]:
    """All maximal runs, by start and period.

    A run repeats its smallest period at least four times, counts six words at
    least, and no neighbouring word extends it.
    """
    if len(ids) < LEAST_WORDS:
        return []
    rules, first = grammar(ids), max(ids) + 1
    derived: list[list[int]] = []
    own: list[set[Run]] = []
    busy: list[bool] = []  # a run crosses this symbol's middle or one below it
    for pair in rules:
        left, right = ([s] if s < first else derived[s - first] for s in pair)
        derived.append(left + right)
        own.append(crossing(derived[-1], len(left)) if len(derived[-1]) >= LEAST_WORDS else set())
        busy.append(bool(own[-1]) or any(s >= first and busy[s - first] for s in pair))
    starts: list[list[int]] = [[] for _ in rules]
    starts[-1].append(0)
    found = set()
    for i in range(len(rules) - 1, -1, -1):
        if not busy[i]:
            continue
        found.update((period, at + start, at + start + length) for start, length, period in own[i] for at in starts[i])
        left, right = rules[i]
        if left >= first:
            starts[left - first] += starts[i]
        if right >= first:
            shift = len(derived[left - first]) if left >= first else 1
            starts[right - first] += [at + shift for at in starts[i]]
    whole: dict[tuple[int, int], int] = {}
    last = (0, 0, 0)
    for period, start, end in [*sorted(found), (0, 0, 0)]:  # pieces of one run overlap by a period or more
        if period == last[0] and start + period <= last[2]:
            last = (period, last[1], max(end, last[2]))
            continue
        if last[0]:
            whole.setdefault((last[1], last[2]), last[0])  # periods ascend, so the smallest stays
        last = (period, start, end)
    return sorted((start, end - start, period) for (start, end), period in whole.items())
