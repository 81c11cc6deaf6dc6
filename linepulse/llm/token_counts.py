"""Exact BPE token counts with a fast path for single-token pre-tokens.

A vocabulary entry is not necessarily reachable through the merge rules, so each entry is encoded
once up front to find those that produce exactly one token. Pre-tokens in that set count as one
token without running BPE; only the rest go through the merges.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from linepulse.llm.batches import BatchFunction, with_text_results
from linepulse.llm.tokenization import (
    Chunker,
    ChunkCache,
    added_tokens,
    open_tokenizer,
    read_tokenizer,
)


def find_single_token_pretokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that the tokenizer's model encodes as exactly one token."""
    model = tokenizer.model
    word_suffix = getattr(model, "end_of_word_suffix", None) or ""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    candidates = {entry.removesuffix(word_suffix) for entry in vocabulary}
    return frozenset(text for text in candidates if len(model.tokenize(text)) == 1)


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with each text's token count, using a ``tokenizers`` file.

    No BOS or EOS token is added, and nothing is truncated or padded. A special token appearing in
    a text counts as one token, matching the library's default. A null or empty text has 0 tokens.
    Rows are counted independently, so ids, duplicate rows and extra columns have no effect, but
    an existing ``n_tokens`` column is replaced. Empty input returns no rows.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    single_tokens = find_single_token_pretokens(open_tokenizer(tokenizer_json))
    # Safe to broadcast: both are bounded by the vocabulary size.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, single_tokens)
    )
    return with_text_results(
        docs,
        text_column,
        lambda: _make_token_counter(*broadcast.value),
        "n_tokens long",
    )


def _make_token_counter(
    tokenizer_json: str, single_tokens: frozenset[str]
) -> BatchFunction:
    tokenizer = open_tokenizer(tokenizer_json)
    added_vocab = added_tokens(tokenizer)
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    apply_bpe = tokenizer.model.tokenize

    def count_chunk_tokens(chunk: str) -> int:
        normalized = normalize(chunk)
        for token in added_vocab:
            if token in chunk or token in normalized:
                return len(tokenizer.encode(chunk, add_special_tokens=False))
        total = 0
        for pre_token, _ in pre_tokenize(normalized):
            total += 1 if pre_token in single_tokens else len(apply_bpe(pre_token))
        return total

    chunker = Chunker(tokenizer)
    cache = ChunkCache(count_chunk_tokens)

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        unique_chunks, chunk_indices, text_offsets = chunker.distinct(texts)
        counts = cache.results(unique_chunks, pa.int64()).to_numpy()[chunk_indices]
        return [np.diff(np.append(0, np.cumsum(counts))[text_offsets])]

    return count_batch_tokens
