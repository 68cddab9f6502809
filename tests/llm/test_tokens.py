import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from readerpulse.llm.columns import plain_words, text_or_empty
from readerpulse.llm.tokens import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    hash_words,
    hash_shingles,
    iter_batch_slices,
    text_bytes,
)
from tests.llm.corpus import documents

TEXTS = st.lists(
    st.none() | st.text("aAbÉé0.\0 \t\n\x0b\x1c\xa0", max_size=40),
    min_size=1,
    max_size=5,
)


def assert_hashes_match_values(hashes, values):
    """Assert that row lengths match and that hashes are equal if and only if their source values are."""
    assert hashes.lengths().tolist() == [len(items) for items in values]
    flat_values = [item for items in values for item in items]
    assert (
        len(set(flat_values))
        == len(set(hashes.values))
        == len(set(zip(flat_values, hashes.values)))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_and_shingle_hashes_match_reference_tokenization(texts):
    encoded = [(text or "").encode().lower() for text in texts]
    text = text_bytes(pa.array(texts, pa.string()))
    assert_hashes_match_values(
        hash_words(text, PUNCTUATION_SPLIT_TABLE),
        [re.findall(rb"[0-9a-z\x80-\xff]+", e) for e in encoded],
    )
    tokenized = [doc.split() for doc in encoded]
    shingles = [
        {tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1)) if tokens}
        for tokens in tokenized
    ]
    assert_hashes_match_values(
        hash_shingles(hash_words(text, WHITESPACE_SPLIT_TABLE), 3).distinct(), shingles
    )


def test_batch_slices_cover_all_rows_and_separate_long_texts():
    texts = pa.array(["a" * 3_000_000, None, "b", "c" * 2_000_000, ""])
    assert [
        np.arange(5)[batch_slice].tolist() for batch_slice in iter_batch_slices(texts)
    ] == [[0], [1, 2, 3], [4]]


def test_word_pattern_splits_only_on_non_alphanumeric_ascii(spark):
    chars = [chr(code) for code in (*range(0x250), 0x2003, 0x212A, 0x1F600)]
    result = documents(spark, enumerate(f"A{char}b" for char in chars)).select(
        "doc_id", plain_words(text_or_empty())
    )
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", f"A{char}b".encode().lower())
        for char in chars
    ]
    assert [
        [word.encode() for word in words] for _, words in sorted(result.collect())
    ] == expected
