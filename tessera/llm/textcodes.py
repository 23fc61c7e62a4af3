"""64-bit codes of words and word sequences, computed over whole texts with numpy.

Words are the runs of characters other than ASCII white space.  Equal words
have equal codes in every process, so codes can be joined across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The same words as a pattern for SQL functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: What stands between them.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FACTORS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_PIECE = 1 << 20


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_up, _down = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the information of each code over all of its bits."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def _piece_codes(data: bytes, head: int, tail: int) -> np.ndarray:
    global _up, _down
    if len(data) > len(_up):
        size = 1 << len(data).bit_length()
        _up, _down = _powers(_BASE, size), _powers(_INVERSE, size)
    chars = np.frombuffer(data, np.uint8)
    edge = np.diff(((chars != 32) & ((chars < 9) | (chars > 13))).view(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return np.empty(0, np.uint64)
    if head:
        ends = np.minimum(ends, starts + head)
    if tail:
        starts = np.maximum(starts, ends - tail)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[chars] * _up[: len(chars)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _down[starts])


def word_codes(data: bytes, head: int = 0, tail: int = 0) -> np.ndarray:
    """One code for each word of a UTF-8 text, in order.

    With ``head`` or ``tail``, it is the code of the word's first or last bytes.

    Long texts are taken in pieces that end at white space, so memory beyond
    the result is bounded by the piece and the longest word.
    """
    if len(data) <= _PIECE:
        return _piece_codes(data, head, tail)
    out, at = [], 0
    while at < len(data):
        end = at + _PIECE
        while end < len(data) and data[end] != 32 and not 9 <= data[end] <= 13:
            end += 1
        out.append(_piece_codes(data[at:end], head, tail))
        at = end
    return np.concatenate(out)


def window_codes(words: np.ndarray, width: int) -> np.ndarray:
    """One code for each run of ``width`` consecutive words, by the run's first word."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total += words[i : i + count] * _FACTORS[i]
    return mix(total)


def shingle_set(data: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct codes of the text's ``width``-word shingles.

    A text of fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    words = word_codes(data)
    return np.unique(window_codes(words, min(width, len(words)))) if len(words) else words


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; null is the empty text."""
    for value in column:
        yield value.as_buffer().to_pybytes() if value.is_valid else b""


def signed(codes: np.ndarray) -> pa.Array:
    """Codes as the signed 64-bit integers that Spark has."""
    return pa.array(codes.view(np.int64))


def list_array(parts: list[np.ndarray]) -> pa.Array:
    """An Arrow list column from one code array per row."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), signed(flat.astype(np.uint64, copy=False)))
