"""Pre-tokenization for byte-level BPE: split texts into words that are encoded independently."""

import numpy as np
import pyarrow as pa
import regex

from kithgate.llm.batches import SPACE, sizes_to_offsets

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
SPLIT_PATTERN = CONTRACTIONS + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A character's class is the index of the capture group that matches it, or 0 if none does.
CHAR_CLASS_PATTERN = r"(\s+)|(\p{L}+)|(\p{N}+)"
WHITE_SPACE = 1


def split_words(texts: list[str], pattern: str) -> pa.ListArray:
    """Return the non-empty matches of `pattern` in each text as UTF-8 bytes."""
    if pattern == SPLIT_PATTERN:
        return _split_by_char_class(texts)
    matches = [
        [match[0].encode() for match in regex.finditer(pattern, text) if match[0]]
        for text in texts
    ]
    return pa.array(matches, pa.list_(pa.binary()))


def _split_by_char_class(texts: list[str]) -> pa.ListArray:
    """Find the `SPLIT_PATTERN` matches by comparing adjacent character classes, avoiding a Python object per word."""
    joined = "".join(texts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    char_classes = _build_char_class_table(int(code_points.max(initial=0)))[code_points]
    text_offsets = sizes_to_offsets([len(text) for text in texts])

    # A word is a run of one character class. The last whitespace character before a word is split off on its own,
    # unless it is a space, which becomes the word's prefix.
    precedes_word = (char_classes[:-1] == WHITE_SPACE) & (
        char_classes[1:] != WHITE_SPACE
    )
    precedes_word[
        text_offsets[(text_offsets > 0) & (text_offsets < len(code_points))] - 1
    ] = False
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != SPACE
    )
    is_boundary[:-2] |= precedes_word
    is_boundary[text_offsets] = True
    for text, offset in zip(texts, text_offsets.tolist()):
        for match in regex.finditer(CONTRACTIONS, text) if "'" in text else ():
            if is_boundary[offset + match.start()]:
                is_boundary[offset + match.start() + 1] = False
                is_boundary[offset + match.end()] = True

    utf8_bytes = joined.encode()
    word_offsets = np.flatnonzero(is_boundary)
    byte_offsets = np.flatnonzero(
        np.frombuffer(utf8_bytes + b" ", np.uint8) & 0xC0 != 0x80
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets[word_offsets].astype(np.int32)),
        pa.py_buffer(utf8_bytes),
    ]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )


def _build_char_class_table(max_code_point: int) -> np.ndarray:
    alphabet = (
        np.arange(max_code_point + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(max_code_point + 1, np.uint8)
    for match in regex.finditer(CHAR_CLASS_PATTERN, alphabet):
        table[match.start() : match.end()] = match.lastindex
    return table
