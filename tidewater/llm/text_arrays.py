"""Texts as arrays of code points, cut into word pieces without a loop over characters."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_CHARS = 1_500_000

SPACE, LETTER, DIGIT, MARK, GLUE = range(5)


def _char_class(code: int) -> int:
    """The class of a code point; GLUE for those that normalisation may join to a neighbour."""
    char = chr(code)
    if char.isspace() and not 0x1C <= code <= 0x1F:
        return SPACE
    if char == "'":
        return GLUE
    if 0xD800 <= code < 0xE000:
        return GLUE
    plain = unicodedata.normalize("NFC", char).lower()
    kinds = {unicodedata.category(c)[0] for c in plain}
    if len(plain) == 1 and kinds == {"L"}:
        return LETTER
    if len(plain) == 1 and kinds == {"N"}:
        return DIGIT
    return MARK if code < 128 else GLUE


class CharTable:
    """A number for each code point, computed when the code point first appears."""

    def __init__(self, classify: Callable[[int], int]):
        self.classify = classify
        self.known = np.full(0x110000, 255, dtype=np.uint8)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        found = self.known[codes]
        new = np.unique(codes[found == 255])
        if len(new):
            self.known[new] = [self.classify(int(c)) for c in new]
            found = self.known[codes]
        return found


char_class = CharTable(_char_class)
is_letter = CharTable(lambda code: chr(code).isalpha())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def text_slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``chars`` characters each, one text at least."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def split_pieces(texts: list[str]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Texts cut where white space, letters, digits and ASCII marks meet.

    Returns (codes, unique, ends): the pieces of all texts as numbers of ``unique``, which are
    in UTF-8, and how many pieces there are up to the end of each text. A-Z is in lower case.
    White space only separates. Apostrophes and characters that normalisation could change are
    not cut from their neighbours, so tokenizing piece by piece equals tokenizing the text for
    tokenizers that lower-case, compose and split at these places.
    """
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join([*encoded, b""]).lower()
    kinds = _byte_classes(data)
    starts = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    before, after = kinds[starts - 1], kinds[starts]
    cut = ((before != GLUE) & (after != GLUE)) | (before == SPACE) | (after == SPACE)
    starts = np.append(0, starts[cut])
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
    word = kinds[starts] != SPACE
    found = pieces.filter(pa.array(word)).dictionary_encode()
    text_ends = np.cumsum([len(t) + 1 for t in encoded])
    ends = np.append(0, np.cumsum(word))[np.searchsorted(starts, text_ends - 1, side="right") - 1]
    # The line feed after a text starts a separator, or lies in one that began in the text.
    return found.indices.to_numpy(), found.dictionary.to_numpy(zero_copy_only=False).tolist(), ends


def _byte_classes(data: bytes) -> np.ndarray:
    """The class of the character that each byte of a UTF-8 text belongs to."""
    ascii_classes = char_class(np.arange(128)).tobytes()
    kinds = np.frombuffer(bytearray(data.translate(ascii_classes + bytes(128))), np.uint8)
    others = data.translate(None, bytes(range(128)))
    if others:
        first = (np.frombuffer(others, np.uint8) & 0xC0) != 0x80
        classes = char_class(code_points(others.decode("utf-8", "surrogatepass")))
        kinds[np.frombuffer(data, np.uint8) >= 128] = classes[np.cumsum(first) - 1]
    return kinds
