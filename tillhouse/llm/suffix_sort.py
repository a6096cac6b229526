"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the suffixes within a single task.

Multikey quicksort resolves most suffixes within their first few bytes. Groups still tied at the shallow depth have
long common prefixes, so they are sorted with a blind trie, which avoids comparing those prefixes repeatedly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.arrays import change_mask, segment_ids, find_runs

SHALLOW_DEPTH = 32
_KEY_BYTES = 8


def suffix_array(
    data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffix offsets ``starts``, sorted by their first ``depth`` bytes within each run of ``group_ids``.

    Each offset must leave at least ``depth`` bytes in ``data``.
    """
    shallow_depth = min(SHALLOW_DEPTH, depth - depth % _KEY_BYTES)
    suffixes, raw = starts.copy(), data.tobytes()
    for group_start, size in _multikey_quicksort(
        eight_byte_keys(data), suffixes, group_ids, shallow_depth
    ):
        tied_suffixes = suffixes[group_start : group_start + size].tolist()
        tails = [
            int.from_bytes(raw[start + shallow_depth : start + depth], "big")
            for start in tied_suffixes
        ]
        suffixes[group_start : group_start + size] = [
            tied_suffixes[index] for index in blind_trie_order(tails)
        ]
    return suffixes


def shares_prefix_with_previous(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first ``depth`` bytes match the previous suffix. Requires ``depth >= 8``."""
    keys = eight_byte_keys(data)
    indices = np.flatnonzero(~change_mask(keys[suffixes]))
    for offset in [
        *range(_KEY_BYTES, depth - _KEY_BYTES, _KEY_BYTES),
        depth - _KEY_BYTES,
    ]:
        indices = indices[
            keys[suffixes[indices] + offset] == keys[suffixes[indices - 1] + offset]
        ]
    shares_prefix = np.zeros(len(suffixes), bool)
    shares_prefix[indices] = True
    return shares_prefix


def eight_byte_keys(data: np.ndarray) -> np.ndarray:
    """Return a view of each eight-byte sliding window as a big-endian integer, preserving lexicographic order."""
    return np.ndarray(max(len(data) - _KEY_BYTES + 1, 0), ">u8", data, strides=1)


def _multikey_quicksort(
    keys: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, shallow_depth: int
) -> list[tuple[int, int]]:
    """Sort ``suffixes`` in place up to ``shallow_depth`` and return the start and size of each group still tied.

    Each pass applies a three-way partition to all unresolved groups at once. Only suffixes equal to the pivot
    advance to their next key.
    """
    rng, tied_groups = np.random.default_rng(0), []
    indices = np.arange(len(suffixes))
    depths = np.zeros(len(suffixes), np.int16)
    while len(indices):
        starts, sizes = find_runs(group_ids)
        at_limit = depths[starts] >= shallow_depth
        tied_groups += zip(
            indices[starts[at_limit & (sizes > 1)]].tolist(),
            sizes[at_limit & (sizes > 1)].tolist(),
        )
        is_active = ~at_limit & (sizes > 1)
        active = np.flatnonzero(np.repeat(is_active, sizes))
        indices = indices[active]
        depths = depths[active]
        sizes = sizes[is_active]

        active_suffixes = suffixes[indices]
        key = keys[active_suffixes + depths].astype(np.uint64)
        pivot = np.repeat(key[np.cumsum(sizes) - 1 - rng.integers(sizes)], sizes)
        group_ids = 3 * segment_ids(sizes) + (key >= pivot) + (key > pivot)
        depths += (key == pivot) * np.int16(_KEY_BYTES)
        order = np.argsort(group_ids, kind="stable")
        suffixes[indices], depths, group_ids = (
            active_suffixes[order],
            depths[order],
            group_ids[order],
        )
    return tied_groups


def blind_trie_order(strings: Sequence[int]) -> list[int]:
    """Return the indices that sort equal-length bit strings in ascending order.

    An internal node is a tuple of the bit it tests and its two children; a leaf lists the indices of equal strings.
    Each insertion descends using only those bits and does a full comparison only with the leaf it reaches.
    """
    stack = [[0]]
    for index in range(1, len(strings)):
        string, node = strings[index], stack[0]
        while isinstance(node, tuple):
            node = node[1][string >> node[0] & 1]
        bit = (string ^ strings[node[0]]).bit_length() - 1
        if bit < 0:
            node.append(index)
            continue
        siblings, side = stack, 0
        while isinstance(node := siblings[side], tuple) and node[0] > bit:
            siblings, side = node[1], string >> node[0] & 1
        siblings[side] = (
            bit,
            [node, [index]] if string >> bit & 1 else [[index], node],
        )

    order = []
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += reversed(node[1])
        else:
            order += node
    return order
