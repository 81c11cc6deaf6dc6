"""Tests that sequence packing preserves tokens, respects capacity limits and packs efficiently."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linepulse.llm import packing
from linepulse.llm.packing import PackingRules, best_fit
from linepulse.llm.token_ids import TextEncoder, merges_by_rank
from linepulse.llm.tokenization import read_tokenizer, tokenizer_file
from tests.builders import collect_sorted
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_docs,
    generate_text,
    rows,
    generate_fuzz_texts,
    with_conflicting_columns,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def reference_packed_sequences(lengths, rules):
    sequences = defaultdict(list)
    for length, sequence_id, offset in zip(
        lengths, *best_fit(lengths, rules), strict=True
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


@settings(deadline=None)
@given(st.lists(st.integers(0, 20), max_size=60), st.sampled_from(["dot", "norm"]))
def test_packing_respects_all_capacity_limits(lengths, score):
    rules = PackingRules(tokens=32, documents=4, attention=420, score=score)
    for pieces in reference_packed_sequences(sorted(lengths, reverse=True), rules):
        assert (
            sum(pieces) <= 32 and len(pieces) <= 4 and sum(n * n for n in pieces) <= 420
        )


@pytest.mark.parametrize("score", ["dot", "norm"])
def test_weights_determine_best_fit_sequence(score):
    lengths = [70, 40, 35, 20]
    by_tokens = PackingRules(100, score=score, weights=(1, 0, 0))
    by_attention = PackingRules(100, score=score, weights=(0, 0, 1))
    assert reference_packed_sequences(lengths, by_tokens) == [[70], [40, 35, 20]]
    assert reference_packed_sequences(lengths, by_attention) == [[70, 20], [40, 35]]


def test_packing_is_near_optimal_for_lognormal_lengths():
    rng = random.Random(2)
    lengths = sorted(
        (int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(4000)), reverse=True
    )
    assert (
        len(reference_packed_sequences(lengths, PackingRules()))
        < 1.005 * sum(lengths) / 2048
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(15)
    definition = read_tokenizer(tokenizer_file(name))
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(3000),
        " ".join(map(chr, range(0x300))),
    ]
    texts += [
        reference_tokenizer.decode(rng.choices(range(49_000), k=50)) for _ in range(500)
    ]
    by_rank = merges_by_rank(definition)
    token_ids, offsets = TextEncoder(definition, by_rank).encode(pa.array(texts))
    assert by_rank == (name == TOKENIZER_FILE)
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" + " a" * 62,
        "a" + " a" * 63,
        generate_text(random.Random(3), 30_000),
    ]
    docs = with_conflicting_columns(
        make_numbered_docs(spark, texts), "pieces", "length"
    )
    pieces = packing.tokenize_into_pieces(docs, tokenizer_file(TOKENIZER_FILE), 64)
    packed = packing.pack_pieces(pieces, PackingRules(64), pool_pieces=500)
    sequences = dict(
        collect_sorted(packing.assemble_sequences(packed), "sequence_id", "token_ids")
    )

    token_ids_by_doc = defaultdict(list)
    columns = ("doc_id", "piece", "start", "length", "sequence_id", "offset")
    for doc_id, piece, start, length, sequence_id, offset in collect_sorted(
        packed, *columns
    ):
        assert start == len(token_ids_by_doc[doc_id]) and (
            length == 64 or piece == 0 < length
        )
        token_ids_by_doc[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert list(token_ids_by_doc.values()) == expected
    assert max(map(len, sequences.values())) == 64 * 4


def test_handles_duplicate_rows_null_lengths_and_empty_input(spark):
    def pack(docs):
        return packing.pack_pieces(
            packing.tokenize_into_pieces(docs, tokenizer_file(TOKENIZER_FILE))
        )

    assert collect_sorted(pack(documents(spark, [(None, "a")] * 3)), "offset") == [
        0,
        2,
        4,
    ]
    assert pack(make_numbered_docs(spark, [])).isEmpty()
    pieces = with_conflicting_columns(
        rows(spark, "length long", [(None,), (5,)]), "offset"
    )
    assert collect_sorted(packing.pack_pieces(pieces), "offset", "start") == [
        (0, "extra"),
        (5, "extra"),
    ]
    with pytest.raises(ValueError, match="fits no sequence"):
        packing.pack_pieces(pieces, PackingRules(attention=24))
