"""Word hashes of whole batches of texts, computed on byte arrays."""

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xBF58476D1CE4E5B9)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

WHITE_SPACE = b" \t\n\r\x0b\x0c"
_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def _separator_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[:33] = table[127] = False  # control characters never belong to a word
    table[list(separators)] = False
    return table


#: Bytes that belong to a word when only white space separates words.
SPACED = _separator_table(WHITE_SPACE)
#: Bytes that belong to a word when ASCII punctuation separates words as well.
PLAIN = _separator_table(WHITE_SPACE + _PUNCTUATION)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their high bits depend on every bit."""
    h = (h ^ (h >> np.uint64(31))) * _STEP
    return (h ^ (h >> np.uint64(29))) * _MIX


def word_hashes(texts: list[str], inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words start.

    ``inside`` says which bytes belong to words. The second array has one more
    entry than there are texts: text ``i`` owns the words from entry ``i`` up to
    entry ``i + 1``. Equal words have equal hashes in every batch.
    """
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    ends_of_texts = np.cumsum([len(r) + 1 for r in raw]) if raw else np.zeros(0, np.int64)
    edges = np.diff(inside[data].astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    bounds = np.concatenate([[0], np.searchsorted(starts, ends_of_texts)])
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = ends - starts
    chars = data[inside[data]]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(chars)) - np.repeat(first, lengths)
    powers = np.ones(int(lengths.max()), np.uint64)
    powers[1:] = _STEP
    powers = np.multiply.accumulate(powers)
    return mix(np.add.reduceat(_BYTE_CODES[chars] * powers[place], first)), bounds


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; entry ``i`` starts at word ``i``."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = total * _MIX + words[k:len(words) - n + 1 + k]
    return mix(total)
