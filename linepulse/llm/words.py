"""Vectorized tokenization, token hashing and n-gram hashing for text batches, using NumPy."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from linepulse.llm.batches import as_bytes

_SPACE = ord(" ")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def build_translation_table(lower_case: bool = False, separators: str = "") -> bytes:
    """Build a byte translation table mapping ASCII whitespace and ``separators`` to spaces."""
    delimiters = (string.whitespace + separators).encode()
    table = bytes.maketrans(delimiters, b" " * len(delimiters))
    return table.lower() if lower_case else table


CASE_SENSITIVE_TABLE = build_translation_table()


class TokenizedTexts(NamedTuple):
    """The tokens of a batch of texts, indexed consecutively across the batch."""

    spaced: np.ndarray
    """Byte buffer of all tokens, each followed by one space."""
    bounds: np.ndarray
    """Start offset of each token in ``spaced``, followed by the end offset of the last token."""
    firsts: np.ndarray
    """Index of each text's first token, followed by the total token count."""

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))

    def run_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start index of each n-gram that fits within a single text."""
        text_ends = np.repeat(self.firsts[1:], np.diff(self.firsts))
        return np.flatnonzero(np.arange(len(text_ends)) + ngram_size <= text_ends)

    def cut(
        self, text_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> list[bytes]:
        """Slice tokens ``[start, stop)`` from the given texts, keeping the space after each one."""
        byte_starts, byte_ends = (
            self.bounds[self.firsts[text_indices] + pos].tolist()
            for pos in (starts, stops)
        )
        buffer = self.spaced.tobytes()
        return [
            buffer[start:end] for start, end in zip(byte_starts, byte_ends, strict=True)
        ]

    def eight_bytes(self, offset: int = 0) -> np.ndarray:
        """Read a uint64 at ``offset`` in each token, zeroing bytes past its trailing space."""
        padded = np.concatenate([self.spaced, np.zeros(offset + 8, np.uint8)])
        windows = np.ndarray(len(self.spaced), "<u8", padded, offset, strides=(1,))
        remaining_bytes = np.diff(self.bounds) - offset
        return windows[self.bounds[:-1]] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )

    def hashes(self) -> np.ndarray:
        """Hash each token to 64 bits. Only the few tokens over 16 bytes are hashed one by one."""
        hashes = combine_hashes(
            combine_hashes(self.eight_bytes(), 0), self.eight_bytes(8)
        )
        for token_index in np.flatnonzero(np.diff(self.bounds) > 16).tolist():
            start, stop = self.bounds[token_index : token_index + 2]
            hashes[token_index] = xxhash.xxh3_64_intdigest(self.spaced[start:stop])
        return combine_hashes(combine_hashes(hashes, 0), 0)


def tokenize(texts: pa.Array, table: bytes = CASE_SENSITIVE_TABLE) -> TokenizedTexts:
    """Apply the translation ``table`` and split on spaces. Null texts produce no tokens."""
    encoded_texts = as_bytes(texts)
    data = np.frombuffer(b" ".join([*encoded_texts, b""]).translate(table), np.uint8)
    token_mask = data != _SPACE
    token_ends = np.flatnonzero(token_mask[:-1] & ~token_mask[1:]) + 1
    token_mask[token_ends] = True
    token_bytes = data[token_mask]
    token_offsets = np.concatenate([[0], np.flatnonzero(token_bytes == _SPACE) + 1])
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in encoded_texts)])
    return TokenizedTexts(
        token_bytes, token_offsets, np.searchsorted(token_ends, text_offsets)
    )


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray | int) -> np.ndarray:
    """Update each sequence's hash with its next element."""
    mixed = hashes * _ODD_MULTIPLIER
    mixed ^= mixed >> 32
    mixed += next_values
    return mixed


def ngram_hashes(token_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete window of ``ngram_size`` consecutive tokens."""
    num_ngrams = max(len(token_hashes) - ngram_size + 1, 0)
    combined = token_hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        combined = combine_hashes(combined, token_hashes[offset : offset + num_ngrams])
    return combined
