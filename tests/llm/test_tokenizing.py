from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.texts import EDGE_CASE_TEXTS
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.tokenizing import TextEncoder, tokenizer_path
from tillhouse.llm.words import WordCache, Words

TEXT_FRAGMENTS = [*" \n\t\r  　\x85\x1caZé中Σ́😀1.,'", " ", "\n", "'s", "<|endoftext|>"]


@cache
def library_and_encoder(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return tokenizer, TextEncoder(tokenizer.to_str().encode())


def assert_same_ids(tokenizer, encoder, texts):
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.text()
        | st.sampled_from(EDGE_CASE_TEXTS)
        | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    tokenizer, encoder = library_and_encoder(name)
    assert encoder.cuts_words
    assert_same_ids(tokenizer, encoder, texts)


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = TextEncoder(tokenizer.to_str().encode())
    assert not encoder.cuts_words
    assert_same_ids(tokenizer, encoder, EDGE_CASE_TEXTS)


def test_word_is_reencoded_only_after_cache_eviction():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([list(word) for word in words.to_pylist()])

    word_cache = WordCache(encode, capacity=4)
    for word in b"abacbdaea":
        text = Words(pa.array([bytes([word])] * 2), np.array([0, 2]))
        assert word_cache.ids_of_texts(text).to_pylist() == [[word, word]]
    assert b"".join(cache_misses) == b"abcdae"
