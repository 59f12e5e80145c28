"""64-bit hashes of the words of many texts at once, computed with numpy.

The words of a batch are hashed together from their UTF-8 bytes, a few
nanoseconds a byte, so counting and shingling jobs never build a Python string
for a word.  A word's hash depends on its bytes alone and is the same in every
task.  Two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 20

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# ASCII characters other than letters and digits; all other characters are word characters.
ASCII_PUNCTUATION = bytes(b for b in range(0x80) if not chr(b).isalnum())

_powers: dict[str, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept and grown in steps of powers of two."""
    key = str(base)
    table = _powers.get(key)
    if table is None or len(table) < size:
        n = 1 << (max(size, _BLOCK) - 1).bit_length()
        table = np.full(n, base, dtype=np.uint64)
        table[0] = 1
        _powers[key] = table = np.multiply.accumulate(table)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _blocks(texts: list[bytes], size: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together, at least one text each."""
    first, held = 0, 0
    for i, t in enumerate(texts):
        if held and held + len(t) > size:
            yield first, i
            first, held = i, 0
        held += len(t) + 1
    if first < len(texts):
        yield first, len(texts)


def _pieces(text: bytes, separators: bytes, size: int) -> list[bytes]:
    """``text`` cut before separators into parts of ``size`` bytes or little more; words stay whole."""
    gap, out, first = re.compile(b"[" + re.escape(separators) + b"]"), [], 0
    while len(text) - first > size and (found := gap.search(text, first + size)):
        out.append(text[first:found.start()])
        first = found.start()
    return [*out, text[first:]]


def hash_words(texts: list[bytes], separators: bytes = WHITE_SPACE, block: int = _BLOCK,
               fold: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash every word of UTF-8 ``texts``; with ``fold``, A-Z are read as a-z.

    Yields, for successive ranges of texts, the index of the first text, the
    word hashes of the range in reading order, and the offsets at which each
    text's words begin (one more than there are texts).  A text longer than
    ``block`` is hashed in parts, so only its hashes are held whole.
    """
    lower = np.arange(256, dtype=np.uint8)
    if fold:
        lower[65:91] += 32
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    gap = separators[:1]
    for a, b in _blocks(texts, block):
        if b == a + 1 and len(texts[a]) > 2 * block:
            words = np.concatenate([h for part in _pieces(texts[a], separators, block)
                                    for _, h, _ in hash_words([part], separators, 4 * max(block, len(part)), fold)])
            yield a, words, np.array([0, len(words)])
            continue
        data = np.frombuffer(gap + gap.join(texts[a:b]) + gap, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(inside[data].view(np.int8))) + 1
        starts, ends = edges[0::2], edges[1::2]
        value = lower[data].astype(np.uint64)
        value += np.uint64(1)
        value *= _power_table(_BASE, len(data))[: len(data)]
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(value, out=total[1:])
        h = (total[ends] - total[starts]) * _power_table(_INVERSE, len(data))[starts]
        begins = np.cumsum([1, *(len(t) + 1 for t in texts[a:b])])
        yield a, mix(h), np.searchsorted(starts, begins)


def text_hashes(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of all words of each text in their order; ``at`` says where texts begin, as ``hash_words`` does."""
    n = np.diff(at)
    place = np.arange(len(words)) - np.repeat(at[:-1], n)
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _power_table(_BASE, int(n.max(initial=0)) + 1)[place], out=total[1:])
    return mix(total[at[1:]] - total[at[:-1]])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its first word."""
    n = len(words) - size + 1
    if n < 1:
        return words[:0]
    h = words[:n].copy()
    for k in range(1, size):
        h = h * np.uint64(_BASE) + words[k:k + n]
    return mix(h)


_ALNUM_WORDS = bytes(32 if b in ASCII_PUNCTUATION else b + 32 if 65 <= b <= 90 else b for b in range(256))


def spaced_words(text: str | None) -> str:
    """The letter-and-digit words of ``text``, lower-case, as `` w1 w2 ... ``.

    Every word has one space on either side, so a phrase written the same way
    is found by plain substring search.  Only A-Z are lower-cased and every
    character outside ASCII belongs to a word.  The result holds one character
    for each UTF-8 byte.  Null and wordless texts give one space.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_ALNUM_WORDS).split()
    return b" ".join([b"", *words, b""]).decode("latin-1") if words else " "


def split_words(spaced: str) -> list[str]:
    """The words of what ``spaced_words`` gives.

    Its characters stand for bytes, so only the plain space parts words: ``str.split()`` would also cut at
    0x85 and 0xA0, which are parts of letters such as the French a with grave accent.
    """
    return spaced.split(" ")[1:-1]


_ALNUM_WORD = re.compile(b"[^" + re.escape(ASCII_PUNCTUATION) + b"]+")


def word_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of ``text`` that hold runs of hit words, of those ``spaced_words`` gives."""
    data = text.encode("utf-8", "surrogatepass")
    words = np.array([m.span() for m in _ALNUM_WORD.finditer(data)])
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    return [{"start": int(chars[words[a][0]]), "end": int(chars[words[b - 1][1]])}
            for a, b in zip(edges[0::2], edges[1::2])]
