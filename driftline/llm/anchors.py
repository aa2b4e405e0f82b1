"""Anchors chosen by content: a sparse set of positions that equal passages always share.

Of all short blocks in a window, the one with the smallest hash is the window's anchor.
Windows with equal content have equal anchors at equal offsets, wherever they stand, so two
copies of a window can be found by their anchors alone. Neighbouring windows mostly share an
anchor, which leaves one row for a run of windows instead of one for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
SPAN_BASE = np.uint64(0xD6E8FEB86659FD93)
PIECE = 1 << 20
LOW = np.uint64((1 << 24) - 1)
_powers = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def rolling(units: np.ndarray, size: int, base: np.uint64 = BASE) -> np.ndarray:
    """The hash of every ``size`` consecutive units, built from hashes of doubling lengths."""
    out, length, step, span = None, 0, units, 1
    factor = base
    with np.errstate(over="ignore"):
        while size:
            if size & 1:
                if out is None:
                    out = step
                else:
                    n = len(out) - span
                    out = out[:n] * factor + step[length : length + n]
                length += span
            size >>= 1
            if size:
                step = step[:-span] * factor + step[span:]
                factor, span = factor * factor, span * 2
    return out


def _prefix(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << len(units).bit_length()
    if n not in _powers:
        inverse = np.uint64(pow(int(SPAN_BASE), -1, 1 << 64))
        _powers[n] = [np.concatenate(([np.uint64(1)], np.full(n, b))).cumprod(dtype=np.uint64) for b in (SPAN_BASE, inverse)]
    up, down = _powers[n]
    return np.concatenate(([np.uint64(0)], (units * up[: len(units)]).cumsum(dtype=np.uint64))), down


def window_runs(units: np.ndarray, lengths: np.ndarray, window: int, block: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows that share an anchor: anchor hash, hash of all units the run covers, text, first window, windows.

    ``units`` holds one 64-bit hash per word or byte of several texts of the given
    ``lengths``, one after another; no window crosses from one to the next. They are taken in
    pieces, which bounds memory; a run that a piece's end cuts is two runs.
    """
    starts = np.concatenate(([0], np.cumsum(lengths)))
    width = window - block + 1
    for at in range(0, len(units) - window + 1, PIECE):
        part = units[at : at + PIECE + window - 1]
        n = len(part) - window + 1
        blocks = mixed(rolling(part, block))
        order = (blocks & ~LOW) | np.arange(len(blocks), dtype=np.uint64)
        padded = np.full(-(-len(order) // width) * width, ~np.uint64(0))
        padded[: len(order)] = order
        tiles = padded.reshape(-1, width)
        before = np.minimum.accumulate(tiles, 1).ravel()
        after = np.minimum.accumulate(tiles[:, ::-1], 1)[:, ::-1].ravel()
        anchor = (np.minimum(after[:n], before[width - 1 : width - 1 + n]) & LOW).astype(np.int64)
        ends = starts[np.searchsorted(starts, at, "right") : np.searchsorted(starts, at + len(part), "left")] - at
        crossing = np.bincount(np.clip(ends - window + 1, 0, n), minlength=n + 1) - np.bincount(np.clip(ends, 0, n), minlength=n + 1)
        anchor[crossing[:n].cumsum() > 0] = -1
        first = np.concatenate(([0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1))
        end = np.append(first[1:], n)
        first, end = first[anchor[first] >= 0], end[anchor[first] >= 0]
        total, down = _prefix(part)
        span = mixed((total[end + window - 1] - total[first]) * down[first])
        text = np.searchsorted(starts, first + at, "right") - 1
        yield blocks[anchor[first]], span, text, first + at - starts[text], end - first
