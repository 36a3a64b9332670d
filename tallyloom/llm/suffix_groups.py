"""Suffix arrays by grouping: linear work, no recursion and no renaming.

Suffixes start out grouped by their first symbol.  Groups are taken in
descending order.  Each suffix of a group points to the nearest one before it
that belongs to a smaller group, and what it points to is longer by the group's
prefix from then on, so it moves up within its own group.  When all groups are
done, each holds the suffixes that share a Lyndon prefix, and one ascending walk
along the same pointers puts every group into its final order.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: bytes) -> np.ndarray:
    """Start of every suffix of ``text`` in ascending order; a prefix sorts before what it begins."""
    if not text:
        return np.zeros(0, np.int64)
    group_of, pointer, ascending, sizes = _lyndon_groups(text)
    return _order_groups(group_of, pointer, ascending, sizes)


def _lyndon_groups(text: bytes) -> tuple[list[int], list[int], list[int], list[int]]:
    """Each suffix's group and pointer, the groups in ascending order, and their sizes.

    Suffixes count from 1, so that pointer 0 means that no smaller one comes before.
    """
    symbols = np.frombuffer(text, np.uint8)
    used, ranks = np.unique(symbols, return_inverse=True)
    group_of = [-1, *ranks.tolist()]
    by_symbol = np.argsort(ranks, kind="stable") + 1
    members = [part.tolist() for part in np.split(by_symbol, np.cumsum(np.bincount(ranks))[:-1])]
    sizes = [len(part) for part in members]
    above, below = list(range(1, len(used) + 1)), list(range(-1, len(used) - 1))
    done, pointer = bytearray(len(text) + 1), [0] * (len(text) + 1)

    descending = []
    group = len(used) - 1
    while group >= 0:
        descending.append(group)
        inside = members[group]
        if len(inside) != sizes[group]:
            inside = [i for i in inside if group_of[i] == group]
        members[group] = None
        inside.sort()
        for i in inside:
            done[i] = 1
        times: dict[int, int] = {}
        for i in inside:
            j = i - 1
            while done[j]:
                j = pointer[j]
            pointer[i] = j
            if j and sizes[group_of[j]] > 1:
                times[j] = times.get(j, 0) + 1
        if times:
            moves: dict[tuple[int, int], list[int]] = {}
            for j, count in times.items():
                moves.setdefault((-count, group_of[j]), []).append(j)
            for (_, old), part in sorted(moves.items()) if len(moves) > 1 else moves.items():
                if len(part) == sizes[old]:
                    continue  # all that is left there goes up together
                new = len(sizes)
                for j in part:
                    group_of[j] = new
                members.append(part)
                sizes.append(len(part))
                sizes[old] -= len(part)
                upper = above[old]
                above.append(upper)
                below.append(old)
                below[upper] = above[old] = new
        group = below[group]
    return group_of, pointer, descending[::-1], sizes


def _order_groups(group_of: list[int], pointer: list[int], ascending: list[int], sizes: list[int]) -> np.ndarray:
    """Walk the suffixes in the order that emerges; each one places those that point the way to it."""
    free = [0] * len(sizes)
    place = 1
    for group in ascending:
        free[group] = place
        place += sizes[group]
    order = [0] * place
    order[0] = place  # the empty suffix
    waiting = bytearray(b"\1") * place
    waiting[0] = 0
    for suffix in order:
        j = suffix - 1
        while waiting[j]:
            waiting[j] = 0
            group = group_of[j]
            order[free[group]] = j
            free[group] += 1
            j = pointer[j]
    return np.array(order[1:]) - 1


def window_classes(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each of ``starts``, the same for those that begin the same ``length`` bytes."""
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_array(text)
    order = order[wanted[order]]
    new = np.ones(len(order), np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), length)
    for first in range(0, len(order) - 1, 1 << 14):
        bytes_of = windows[order[first:first + (1 << 14) + 1]]
        new[first + 1:first + len(bytes_of)] = (bytes_of[1:] != bytes_of[:-1]).any(axis=1)
    classes = np.zeros(len(text), np.int64)
    classes[order] = np.cumsum(new) - 1
    return classes[starts]
