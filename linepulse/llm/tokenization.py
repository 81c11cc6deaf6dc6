"""Apply a BPE tokenizer file to many texts, encoding each distinct chunk of text only once.

A *chunk* runs from the last whitespace before a word to the last whitespace before the next word,
or to punctuation that follows a letter; a newline at that boundary is its own chunk. For tokenizers
that split at these boundaries before merging, encoding by chunk matches encoding the full text.
"""

import os
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from linepulse.llm.batches import unflatten_bytes, flatten_bytes

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_MAX_CACHE_BYTES = 96 * 2**20
_CACHE_ENTRY_BYTES = 130
_WORD_END_MARKS = string.punctuation.replace("'", "")
_PROBE = (
    "It's  a probe. So,\n\nin 2 (so-so) or\tthree  \n lines of the 1980s: déjà vu! "
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file, validating on a sample text that chunking preserves tokens.

    Only the driver needs access to the file.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = open_tokenizer(tokenizer_json)
    unique_chunks, chunk_indices, _ = Chunker(tokenizer).distinct(pa.array([_PROBE]))
    texts = [_PROBE, *unique_chunks.take(chunk_indices).to_pylist()]
    expected_ids, *ids_per_chunk = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    if expected_ids != [token_id for ids in ids_per_chunk for token_id in ids]:
        raise ValueError(f"{path} does not split texts at white space and punctuation")
    return tokenizer_json


def open_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the added tokens, which the tokenizer extracts before any other processing."""
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


class ChunkCache(dict):
    """Per-task cache of results by chunk, cleared whenever it exceeds its size limit."""

    def __init__(self, compute: Callable[[str], object]):
        self._compute = compute
        self._bytes = 0

    def __missing__(self, chunk: str) -> object:
        self._bytes += _CACHE_ENTRY_BYTES + 3 * len(chunk)
        result = self[chunk] = self._compute(chunk)
        return result

    def results(self, chunks: pa.Array, dtype: pa.DataType) -> pa.Array:
        """Return the result for each chunk, computing it on a cache miss."""
        if self._bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        return pa.array(
            [self[chunk] for chunk in chunks.to_numpy(zero_copy_only=False)], dtype
        )


class Chunker:
    """Splits texts into chunks, never inside or immediately before an added token such as EOS."""

    def __init__(self, tokenizer: Tokenizer):
        added_vocab = [token.encode() for token in added_tokens(tokenizer)]
        self._spaces = _byte_set(string.whitespace.encode())
        self._letters = _byte_set(string.ascii_letters.encode())
        self._marks = _byte_set(_WORD_END_MARKS.encode()) & ~_byte_set(
            b"".join(added_vocab)
        )
        unsafe_starts = [
            *range(ord(" ") + 1),
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token[0] for token in added_vocab),
        ]
        self._word_starts = ~_byte_set(unsafe_starts)

    def distinct(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the unique chunks, each chunk's dictionary index, and per-text chunk offsets."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        candidates = np.flatnonzero((self._spaces | self._marks)[data[:-1]])
        starts_word = (
            self._spaces[data[candidates]]
            & self._word_starts[data[candidates + 1]]
            & ~is_boundary[candidates + 1]
        )
        ends_word = self._marks[data[candidates]] & self._letters[data[candidates - 1]]
        is_boundary[candidates[starts_word | ends_word]] = True
        is_boundary[candidates[starts_word & (data[candidates] != ord(" "))] + 1] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        encoded = (
            unflatten_bytes(data, chunk_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(chunk_offsets, text_offsets),
        )


def _byte_set(members: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(members))
