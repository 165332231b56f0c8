"""Linear-time suffix sorting by groups of Lyndon prefixes.

Suffixes start out grouped by their first symbol.  Groups are taken in
descending order; every member hands its group's prefix to its previous smaller
suffix, which moves to a higher part of its own group.  In the end each group
holds the suffixes with one Lyndon prefix.  A suffix's place in its group
follows from what comes after that prefix, so one ascending pass over finished
places fills in all others.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (whole numbers from 1) in order."""
    symbols = np.append(text.astype(np.int64), 0)
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    ranked = symbols[by_symbol]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    last = np.append(first[1:], n)
    groups = np.empty(n, np.int64)
    groups[by_symbol] = np.repeat(first, last - first)

    group = groups.tolist()  # a group is named by its first place
    members = {a: by_symbol[a:b].tolist() for a, b in zip(first.tolist(), last.tolist(), strict=True)}
    start_at = dict(zip(last.tolist(), first.tolist(), strict=True))  # by the place after the last one
    end_of = dict(zip(first.tolist(), last.tolist(), strict=True))
    smaller = [-1] * n

    end = n
    while end > 1:  # the end of the text hands on nothing
        here = start_at[end]
        found = []
        for i in members.pop(here):
            if group[i] == here:  # else it has moved on
                p = i - 1
                while group[p] >= here:  # stops at -1, the end of the text and its lowest group
                    p = smaller[p]
                smaller[i] = p
                if p >= 0:
                    found.append(p)
        once = set(found)
        if len(once) == len(found):
            levels = [found]
        else:
            # Whoever is followed by the prefix more often goes higher.
            times = Counter(found)
            levels = [[p for p in times if times[p] == k] for k in sorted(set(times.values()), reverse=True)]
        for level in levels:
            moves: dict[int, list[int]] = {}
            for p in level:
                old = group[p]
                if old in moves:
                    moves[old].append(p)
                else:
                    moves[old] = [p]
            for old, moved in moves.items():
                top = end_of[old]
                new = top - len(moved)
                members[new] = moved
                if new != old:
                    end_of[old] = start_at[top] = new
                    start_at[new] = old
                    end_of[new] = top
                    for p in moved:
                        group[p] = new
        end = here

    order = [n - 1] * n
    free = list(range(n))
    placed = bytearray(n)
    placed[-1] = 1  # also ends the walk at -1
    for k in range(n):
        p = order[k] - 1
        while not placed[p]:
            g = group[p]
            order[free[g]] = p
            free[g] += 1
            placed[p] = 1
            p = smaller[p]
    return np.array(order[1:], dtype=np.int64)
