"""Tests that token counts match the Hugging Face tokenizers library."""

import pytest
from tokenizers import Tokenizer, models

from linepulse.llm.token_counts import find_single_token_pretokens, with_token_counts
from linepulse.llm.tokenization import read_tokenizer, tokenizer_file
from tests.builders import collect_sorted
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_docs,
    generate_fuzz_texts,
    with_conflicting_columns,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_reference_tokenizer(spark, name):
    texts = [*EDGE_CASE_TEXTS, "A very long text. " * 130_000]
    texts += generate_fuzz_texts(3000)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]
    actual = with_token_counts(make_numbered_docs(spark, texts), tokenizer_file(name))
    assert collect_sorted(actual, "doc_id", "n_tokens") == list(enumerate(expected))


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    model = models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")])
    assert find_single_token_pretokens(Tokenizer(model)) == {"a", "b", "c", "bc", "ab"}


def test_rejects_tokenizer_that_merges_across_whitespace(tmp_path):
    path = str(tmp_path / "made_up.json")
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(path)
    with pytest.raises(ValueError, match="white space"):
        read_tokenizer(path)


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    path = tokenizer_file("word_bpe_49k.json")
    docs = with_conflicting_columns(
        documents(spark, [(None, "two words")] * 2), "n_tokens"
    )
    assert (
        collect_sorted(with_token_counts(docs, path), "n_tokens", "id")
        == [(2, "extra")] * 2
    )
    assert with_token_counts(make_numbered_docs(spark, []), path).isEmpty()
