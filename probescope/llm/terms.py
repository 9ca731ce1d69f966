"""Counting the words of many texts at once.

A term is a run of letters: A-Z and a-z, which count alike, and all characters
beyond ASCII.  Terms are found in the bytes of a whole batch of texts.  Those
of up to sixteen bytes are packed into one or two 64-bit words and sorted digit
by digit, with a bucket for each length so that short terms take few passes;
longer ones are sorted as bytes.  Equal terms then lie together and are counted
as runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_PACKED = 16
#: Bytes of text that are counted together; a longer text is counted on its own.
_BYTES_AT_ONCE = 8_000_000
#: Each byte as terms hold it; 0 ends a term.
_LETTER = np.array([b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 0 for b in range(256)], np.uint8)


def _ordered(digits: list[np.ndarray], groups: np.ndarray) -> np.ndarray:
    """A stable order by group, then by digits of 16 bits, the last of which counts least.

    numpy sorts 16-bit numbers by radix if it is to keep equal ones in order.
    """
    order = np.argsort(digits[-1], kind="stable")
    for digit in [*digits[-2::-1], groups]:
        order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(changed: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each run of equal terms, and the number of documents in it."""
    starts = np.flatnonzero(changed)
    another = changed.copy()
    another[1:] |= documents[1:] != documents[:-1]
    return starts, np.diff(np.r_[starts, len(changed)]), np.add.reduceat(another.astype(np.int64), starts)


def _changes(*columns: np.ndarray) -> np.ndarray:
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return changed


def _strings(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The terms at these places as an Arrow column."""
    ends = np.cumsum(lengths)
    at = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
    offsets = np.r_[0, ends].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters[at])])


def count_terms(texts: pa.Array, groups: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """For each group and term in ``texts``: the group, the term, its occurrences and the texts that hold it.

    ``groups`` has a number below 65,536 for each text.  Results come in parts,
    so a term of a group may come several times, each time for other texts.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _BYTES_AT_ONCE, "right")) - 1)
        yield from _count(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first], groups[first:last])
        first = last


def _count(data: np.ndarray, bounds: np.ndarray, groups: np.ndarray) -> Iterator[tuple]:
    # A gap behind the last letter lets every term be read as sixteen bytes.
    letters = np.concatenate([_LETTER[data], np.zeros(_PACKED, np.uint8)])
    inside = letters > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[bounds[:-1]] = inside[bounds[:-1]]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[bounds[1:][bounds[1:] > 0] - 1] = inside[bounds[1:][bounds[1:] > 0] - 1]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    documents = np.searchsorted(bounds, starts, "right") - 1
    groups = groups.astype(np.uint16)[documents]
    size = np.where(lengths > _PACKED, lengths, (lengths + 1) // 2 * 2)  # one bucket for each number of digits
    by_size = np.argsort(size, kind="stable")
    for bucket in np.split(by_size, np.flatnonzero(np.diff(size[by_size])) + 1):
        if not len(bucket):
            continue
        at, length, own, width = starts[bucket], lengths[bucket], groups[bucket], int(size[bucket[0]])
        if width > _PACKED:
            whole = np.lib.stride_tricks.sliding_window_view(letters, width)[at].view(f"S{width}").ravel()
            order = np.lexsort((whole, own))
            columns = [whole[order]]
        else:
            words = np.lib.stride_tricks.sliding_window_view(letters, _PACKED)[at].view(">u8").astype(np.uint64)
            bits = 8 * length
            words[:, 0] &= ~np.uint64(0) << np.maximum(64 - bits, 0).astype(np.uint64)
            words[:, 1] = np.where(bits > 64, words[:, 1] >> np.minimum(128 - bits, 63).astype(np.uint64)
                                   << np.minimum(128 - bits, 63).astype(np.uint64), 0)
            digits = [(words[:, i // 4] >> np.uint64(48 - i % 4 * 16)).astype(np.uint16) for i in range(width // 2)]
            order = _ordered(digits, own)
            columns = [words[order, i] for i in range((width + 7) // 8)]
        run, count, held = _runs(_changes(own[order], *columns), documents[bucket][order])
        places = order[run]
        yield own[places], _strings(letters, at[places], length[places]), count, held
