"""Encode texts to token ids with a ``tokenizers`` file, batching BPE merges for plain words.

A byte-level pre-tokenizer never splits a plain word, so only the BPE merges remain. ``tiktoken``
runs those several times faster, and is used wherever it provably produces the same ids.
"""

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linepulse.llm.batches import unflatten_bytes, flatten_bytes
from linepulse.llm.tokenization import Chunker, ChunkCache, added_tokens, open_tokenizer

TOKEN_ID = np.dtype("<u4")

# An optional space followed by Latin letters, which all Unicode versions classify the same way.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def merges_by_rank(tokenizer_json: str) -> bool:
    """Return whether the tokenizer encodes plain words by always merging to the lowest token id.

    This holds if its merges are ordered by token id and every token is reachable through them.
    """
    tokenizer = open_tokenizer(tokenizer_json)
    model = json.loads(tokenizer_json)["model"]
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        model["type"] != "BPE"
        or not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
    ):
        return False
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    return (
        tokenizer.normalizer is None
        and not any(
            re.match(_PLAIN_WORD, token) or token == " "
            for token in added_tokens(tokenizer)
        )
        and all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))
        and all(
            tokenizer.model.tokenize(text)[0].id == rank
            for text, rank in model["vocab"].items()
        )
    )


class TextEncoder:
    """Per-task text encoder. Set ``use_tiktoken`` to ``merges_by_rank(tokenizer_json)``."""

    def __init__(self, tokenizer_json: str, use_tiktoken: bool):
        tokenizer = open_tokenizer(tokenizer_json)

        def encode_chunk(chunk: str) -> bytes:
            return np.array(
                tokenizer.encode(chunk, add_special_tokens=False).ids, TOKEN_ID
            ).tobytes()

        self._chunker = Chunker(tokenizer)
        self._others = ChunkCache(encode_chunk)
        self._merger = _build_line_encoding(tokenizer) if use_tiktoken else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts have no tokens."""
        unique_chunks, chunk_indices, text_offsets = self._chunker.distinct(texts)
        is_plain = pc.match_substring_regex(unique_chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        is_plain = is_plain & (self._merger is not None)
        encoded = [
            self._others.results(unique_chunks.filter(~is_plain), pa.large_binary())
        ]
        if is_plain.any():
            encoded.append(self._merge(unique_chunks.filter(is_plain)))
        positions = (
            np.where(
                is_plain, len(encoded[0]) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        data, chunk_offsets = flatten_bytes(
            pa.concat_arrays(encoded).take(positions[chunk_indices])
        )
        return data.view(TOKEN_ID), chunk_offsets[text_offsets] // TOKEN_ID.itemsize

    def _merge(self, words: pa.Array) -> pa.Array:
        lines = "\n".join([*words.to_numpy(zero_copy_only=False), ""])
        ids = self._merger.encode_to_numpy(lines).astype(TOKEN_ID)
        is_newline = ids == self._merger.encode_single_token("\n")
        ends = np.flatnonzero(is_newline) - np.arange(len(words))
        return unflatten_bytes(
            ids[~is_newline].view(np.uint8), np.append(0, ends) * TOKEN_ID.itemsize
        )


def _build_line_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """Build an encoding from the tokenizer's vocabulary that treats each line as one pre-token."""
    # The vocabulary maps visible bytes to themselves and the rest to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    ranks = {
        text.translate(byte_decoder).encode("latin-1"): rank
        for text, rank in vocabulary.items()
    }
    return tiktoken.Encoding(
        "lines", pat_str=r"[^\n]+|\n", mergeable_ranks=ranks, special_tokens={}
    )
