from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dealscope.llm.batches import split_batches
from dealscope.llm.text_arrays import split_words, text_bytes
from tests.llm.corpus import plain_words

TEXTS = st.lists(
    st.none() | st.text("aBÉ漢 \t\n\x0b\x0c\r\x1c\x85\x00", max_size=12), max_size=20
)


@given(TEXTS, st.integers(1, 60), st.booleans())
@settings(deadline=None, database=None, max_examples=300)
def test_words_and_bytes_are_independent_of_batch_size(texts, size, lower):
    words, decoded_texts = [], []
    for batch in split_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], size=size
    ):
        tokenized, (data, offsets) = split_words(batch["text"], lower), text_bytes(
            batch["text"]
        )
        words += tokenized.lists(tokenized.codes >= 0).to_pylist()
        decoded_texts += [
            data[start:end].tobytes().decode() for start, end in pairwise(offsets)
        ]
    assert words == [plain_words(text, lower) for text in texts] and decoded_texts == [
        text or "" for text in texts
    ]
