"""Best-fit packing plan over a histogram of lengths.

``plan`` packs ``counts[length]`` items of every length into sequences of ``size``.  First
come the dominance rules of Martello and Toth: where a small set around the longest item is
provably as good as any other choice, it is fixed for good.  What is left is packed best fit,
longest first.  Equal lengths are interchangeable, so the work depends on the number of
distinct lengths (at most ``size``), not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict

import numpy as np

Pattern = tuple[int, ...]


def plan(counts: dict[int, int], size: int) -> list[tuple[Pattern, int]]:
    """Patterns (lengths that share a sequence) and how many sequences use each."""
    left = {n: c for n, c in counts.items() if c > 0}
    return _fix_dominant(left, size) + _best_fit(left, size)


def _fix_dominant(left: dict[int, int], size: int) -> list[tuple[Pattern, int]]:
    """Fix dominating sets and take them out of ``left``."""
    fixed: list[tuple[Pattern, int]] = []
    lengths = sorted(left)

    def fix(*pattern: int) -> None:
        times = min(left[n] // pattern.count(n) for n in pattern)
        fixed.append((pattern, times))
        for n in set(pattern):
            left[n] -= times * pattern.count(n)
            if not left[n]:
                del left[n], lengths[bisect_right(lengths, n) - 1]

    def largest(limit: int, *taken: int) -> int:
        """The longest free item of at most ``limit``, 0 if there is none."""
        i = bisect_right(lengths, limit) - 1
        while i >= 0 and left[lengths[i]] <= taken.count(lengths[i]):
            i -= 1
        return lengths[i] if i >= 0 else 0

    def fits(n: int, room: int, taken: int, above: int = 0) -> bool:
        """Whether the n shortest free items longer than ``above`` fit into the room together."""
        for k in lengths[bisect_right(lengths, above):][:n + 1]:
            use = min(n, left[k] - (k == taken))
            n, room = n - use, room - use * k
            if not n or room < 0:
                break
        return not n and room >= 0

    for longest in sorted(left, reverse=True):
        while longest in left:
            room = size - longest
            partner = largest(room, longest)
            if not partner:
                fix(longest)
            elif partner == room or not fits(2, room, longest):
                fix(longest, partner)
            elif fits(3, room, longest):
                break
            else:
                pairs = (a + largest(room - a, longest, a) for a in lengths[:bisect_right(lengths, room // 2)]
                         if largest(room - a, longest, a) and left[a] > (a == longest))
                second = largest(room - partner, longest, partner)
                if partner >= max(pairs):
                    fix(longest, partner)
                elif second and not fits(2, room, longest, above=second):
                    fix(longest, partner, second)
                else:
                    break
    return fixed


def _best_fit(left: dict[int, int], size: int) -> list[tuple[Pattern, int]]:
    """Longest first, each into the fullest sequence that has room for it."""
    rooms: list[int] = []
    by_room: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)

    def keep(pattern: Pattern, times: int, room: int) -> None:
        if room not in by_room:
            insort(rooms, room)
        by_room[room].append((pattern, times))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            k = bisect_right(rooms, length - 1)
            if k == len(rooms):
                each = size // length
                if n // each:
                    keep((length,) * each, n // each, size - each * length)
                if n % each:
                    keep((length,) * (n % each), 1, size - n % each * length)
                break
            room = rooms[k]
            pattern, times = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[k]
            fits = min(room // length, n)
            use = min(times, n // fits)
            if use < times:
                keep(pattern, times - use, room)
            keep(pattern + (length,) * fits, use, room - fits * length)
            n -= use * fits
    return [x for group in by_room.values() for x in group]


def slots(patterns: list[tuple[Pattern, int]]) -> dict[str, np.ndarray]:
    """Where the items of each length go.  The item of rank r (from 0 within its length) takes
    the slot with the greatest ``rank`` not above r; its sequence is ``sequence + r - rank``."""
    rows, taken, sequence = [], defaultdict(int), 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    rows.sort()
    table = np.array(rows, np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T.copy()))
