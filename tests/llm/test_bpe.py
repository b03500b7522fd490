import os
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dealscope.llm import bpe, queries
from dealscope.llm.bpe import ChunkEncoder, ChunkSettings, split_into_chunks
from dealscope.operators.frames import literal_frame
from tests.llm.corpus import make_documents_df, edge_case_documents, generate_text
from tests.support import assert_same_rows, data_folder, read_rows

TOKENIZER_FILES = [queries.TOKENIZER_FILE, "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "'s",
        "'ll",
        "'",
        "!!",
        "12",
        "the",
        "ing",
        "ΟΔΟΣ",
        "İ",
        "漢",
        "e",
        "\x00",
    ],
    *[" "] * 6,
    *[
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\N{NO-BREAK SPACE}",
        "\N{EN QUAD}",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{ZERO WIDTH SPACE}",
    ],
    *[
        "\N{COMBINING ACUTE ACCENT}",
        "\N{HANGUL CHOSEONG KIYEOK}",
        "\N{HANGUL JUNGSEONG A}",
        "\N{GRINNING FACE}",
    ],
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_digests_match_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    expected = []
    for row in read_rows(data_folder("sf0.01"), "documents"):
        ids = reference_token_ids(tokenizer, row["text"])
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert_same_rows(queries.token_digests(spark, data_folder("sf0.01")), expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("by_word", [True, False])
def test_encoding_is_independent_of_chunk_boundaries(name, by_word):
    rng = Random(7)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = ChunkEncoder(tokenizer, {}, by_word)
    for _ in range(300):
        text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=80))
        boundaries = sorted(rng.sample(range(1, len(text)), 5))
        (ids,) = encoder.encode_texts(
            [
                [
                    text[start:end]
                    for start, end in zip([0, *boundaries], [*boundaries, None])
                ]
            ]
        )
        assert memoryview(ids).cast("i").tolist() == reference_token_ids(
            tokenizer, text
        )


def test_passage_chunks_are_stable_across_offsets():
    rng = Random(8)
    passage = generate_text(rng, 3000, "é 漢 ka lo mi nu re")
    texts = [generate_text(rng, 17) + passage, "", passage + generate_text(rng, 50)]
    first_chunks, empty_chunks, second_chunks = split_into_chunks(pa.array(texts), 256)
    assert [
        "".join(chunks) for chunks in (first_chunks, empty_chunks, second_chunks)
    ] == texts
    assert len(set(first_chunks) & set(second_chunks)) >= len(first_chunks) - 4 > 20


@pytest.mark.parametrize(
    ("name", "budget"), [(TOKENIZER_FILES[0], 1 << 20), (TOKENIZER_FILES[1], 1500)]
)
def test_edge_cases_and_shared_passages_round_trip(spark, name, budget):
    rng = Random(9)
    tokenizer = bpe.load_tokenizer(spark, tokenizer_path(name))
    passage = generate_text(rng, 1500)
    rows = [(n, f"{generate_text(rng, n)}{passage}<|endoftext|>") for n in range(12)]
    settings = ChunkSettings(mean_bytes=128, max_shared_bytes=budget)
    shared_chunks = bpe.encode_shared_chunks(
        make_documents_df(spark, rows), tokenizer, settings
    )
    assert (
        0 < len(shared_chunks) < 24
        if budget < len(passage)
        else len(shared_chunks) > 24
    )

    rows += edge_case_documents()
    encoded_df = bpe.encode_documents(
        make_documents_df(spark, rows), tokenizer, settings
    )
    expected_encoded = [
        (doc_id, reference_token_ids(tokenizer.value, text)) for doc_id, text in rows
    ]
    assert_same_rows(encoded_df, expected_encoded)
    expected_decoded = [
        (doc_id, tokenizer.value.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_encoded
    ]
    assert_same_rows(bpe.decode_documents(encoded_df, tokenizer), expected_decoded)


def test_decode_skips_null_and_out_of_vocabulary_ids(spark):
    encoded_df = literal_frame(
        spark,
        [(1, None), (2, [0, None, -1, 10**6, 1])],
        "doc_id long, token_ids array<int>",
    )
    decoded_df = bpe.decode_documents(
        encoded_df, bpe.load_tokenizer(spark, queries.tokenizer_path())
    )
    assert_same_rows(decoded_df, [(1, ""), (2, '! "')])
