"""Longest previous factor (LPF) array for a set of suffixes (Crochemore and Ilie, 2008)."""

from __future__ import annotations

import numpy as np

# Sentinel that pads a suffix past its end. This byte never occurs in valid UTF-8.
END = 0xFF


def longest_previous_factors(
    suffixes: np.ndarray, doc_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any suffix of a smaller doc ID.

    The LCP never grows with distance in sorted suffix order, so the best match is either the
    nearest preceding or the nearest following suffix with a smaller doc ID.

    Args:
        suffixes: one row of bytes per suffix, ending in at least one `END`.
        min_length: matches shorter than this are reported as 0.
    """
    factors = np.zeros(len(suffixes), np.int32)
    if len(suffixes) < 2:
        return factors
    suffixes = np.ascontiguousarray(suffixes)
    order = np.argsort(suffixes.view(f"S{suffixes.shape[1]}").ravel())
    suffixes = suffixes.take(order, axis=0)
    doc_ids = doc_ids[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches |= suffixes[1:] == END
    lcp = mismatches.argmax(axis=1).astype(np.int32)
    lcp[lcp < min_length] = 0
    previous_lcp = _lcp_with_previous_smaller(doc_ids, lcp)
    next_lcp = _lcp_with_previous_smaller(doc_ids[::-1], lcp[::-1])[::-1]
    factors[order] = np.maximum(previous_lcp, next_lcp)
    return factors


def _lcp_with_previous_smaller(doc_ids: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each entry's LCP with the nearest preceding entry that has a smaller doc ID.

    `lcp[i]` is the LCP of entries i and i + 1, so the result is a range minimum over `lcp`. The
    backward search uses binary lifting, so the number of steps is logarithmic in the longest run
    of nonzero values.
    """
    padded_lcp = np.concatenate([np.zeros(1, lcp.dtype), lcp])
    longest_run = np.diff(np.flatnonzero(padded_lcp == 0), append=len(padded_lcp)).max()
    # Sparse table: level k holds the minima of the 2**k entries ending at each position.
    levels = [(doc_ids, padded_lcp)]
    while 2 ** len(levels) < longest_run:
        step = 2 ** (len(levels) - 1)
        levels.append(tuple(_shifted_minimum(values, step) for values in levels[-1]))

    query_idx = np.flatnonzero(padded_lcp)
    pos = query_idx.copy()
    query_doc_ids = doc_ids[query_idx]
    match_len = padded_lcp[query_idx]
    for level, (min_doc_id, min_lcp) in reversed(list(enumerate(levels))):
        active = np.flatnonzero(
            (match_len > 0) & (min_doc_id[pos - 1] >= query_doc_ids)
        )
        match_len[active] = np.minimum(match_len[active], min_lcp[pos[active] - 1])
        pos[active] = np.maximum(pos[active] - 2**level, 0)
    result = np.zeros_like(padded_lcp)
    result[query_idx] = match_len
    return result


def _shifted_minimum(values: np.ndarray, step: int) -> np.ndarray:
    return np.concatenate([values[:step], np.minimum(values[step:], values[:-step])])
