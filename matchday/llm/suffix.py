"""Suffix arrays by two-stage sorting, and repeated substrings found with them."""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later."""
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    decides = np.flatnonzero(step)
    return step[decides[np.searchsorted(decides, np.arange(len(text)))]] > 0


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` bytes.

    Only suffixes smaller than their successors are compared with each other.
    The rest follow from one scan over the buckets of first bytes: when a suffix
    comes up, the suffix one byte longer is next in its own bucket, if it is
    larger than this one.
    """
    n = len(data)
    text = np.frombuffer(data, np.uint8)
    if not n:
        return np.empty(0, np.int64)
    small = _smaller_than_next(text)
    direct = np.array(sorted(np.flatnonzero(small).tolist(), key=lambda i: data[i : i + depth]), np.int64)
    sizes, direct_sizes = np.bincount(text, minlength=256), np.bincount(text[direct], minlength=256)
    ends = np.cumsum(sizes)
    free = ends - sizes
    direct_ends = np.cumsum(direct_sizes)
    out = np.empty(n, np.int64)

    def induce(suffixes: np.ndarray) -> None:
        longer = suffixes - 1
        longer = longer[longer >= 0]
        longer = longer[~small[longer]]
        first = text[longer]
        order = np.argsort(first, kind="stable")
        counts = np.bincount(first, minlength=256)
        offsets = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        out[free[first[order]] + offsets] = longer[order]
        free[:] += counts

    induce(np.array([n]))
    for byte in np.flatnonzero(sizes):
        at = ends[byte] - sizes[byte]
        while at < free[byte]:  # what a run of one byte adds to its own bucket comes up in the next turn
            upto = free[byte]
            induce(out[at:upto])
            at = upto
        own = direct[direct_ends[byte] - direct_sizes[byte] : direct_ends[byte]]
        out[at : ends[byte]] = own
        induce(own)
    return out


def _share(data: bytes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the common prefix of the suffixes at ``a`` and ``b`` has ``length`` bytes or more."""
    same = np.arange(len(a))
    eight = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))
    one = np.frombuffer(data, np.uint8)
    for at in range(0, length - 7, 8):
        same = same[eight[a[same] + at] == eight[b[same] + at]]
    for at in range(length - length % 8, length):
        same = same[one[a[same] + at] == one[b[same] + at]]
    out = np.zeros(len(a), bool)
    out[same] = True
    return out


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string the places where a substring of ``length`` bytes starts that also starts elsewhere in the strings."""
    data = b"".join(strings)
    ends = np.cumsum([len(s) for s in strings])
    found = suffix_array(data, length)
    owner = np.searchsorted(ends, found, side="right")
    whole = found + length <= ends[np.minimum(owner, len(ends) - 1)] if len(strings) else np.zeros(0, bool)
    found = found[whole]
    shares = _share(data, found[:-1], found[1:], length) if len(found) > 1 else np.zeros(0, bool)
    repeated = np.zeros(len(found), bool)
    repeated[:-1] |= shares
    repeated[1:] |= shares
    starts = np.sort(found[repeated])
    cuts = np.searchsorted(starts, ends)
    return [part - (end - len(s)) for part, end, s in zip(np.split(starts, cuts[:-1]), ends, strings)]
