"""Byte-pair encoding with chunk-level deduplication, so text shared across documents is encoded only once.

Texts are split by content-defined chunking with a rolling hash (Xia et al., "FastCDC", 2016), so a shared passage
produces the same chunks at any offset. Chunks that occur more than once in the corpus are encoded once and
broadcast; the rest are encoded within their partition. A chunk boundary may fall inside a word, so a window around
each boundary is re-encoded and widened until both its ends match the tokens on either side. The only text that is
shuffled is the shared chunks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dealscope.llm.batches import (
    Batches,
    replace_invalid_utf8,
    collect_most_frequent,
    split_batches,
    to_objects,
)
from dealscope.llm.text_arrays import counts_to_offsets, text_bytes
from dealscope.runtime import materialize, scratch_scope, get_partition_count

ID_BYTES = 4
MIN_CHUNK_BYTES = 64
INITIAL_CONTEXT_SIZE = 16
MAX_CACHE_ENTRIES = 500_000
MAX_CACHED_WORD_LENGTH = 48
WORDS_PER_CALL = 128

# The characters with Unicode's White_Space property.
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)
_WORD_END_PATTERN = re.compile(f"(?<=[^{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]")
_GEAR_HASH_TABLE = np.random.default_rng(0).integers(1 << 16, size=256, dtype=np.uint16)


@dataclass(frozen=True)
class ChunkSettings:
    """Chunking and caching settings.

    Attributes:
        mean_bytes: the target average chunk size in bytes.
        max_shared_chunks, max_shared_bytes: limits on the chunks whose ids are broadcast, most frequent first.
            Any others are encoded at each occurrence, with the same result.
        by_word: whether workers may encode new chunks word by word and cache the results. This is valid for
            tokenizers that add no prefix to a text, and always split where whitespace follows a word or
            one of ``.,:;!?`` follows a letter.
    """

    mean_bytes: int = 512
    max_shared_chunks: int = 100_000
    max_shared_bytes: int = 32 << 20
    by_word: bool = True


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Load a ``tokenizers`` JSON file on the driver and broadcast it with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return spark.sparkContext.broadcast(tokenizer)


def encode_documents(
    docs: DataFrame,
    tokenizer: Broadcast,
    settings: ChunkSettings = ChunkSettings(),
    decode: bool = False,
) -> DataFrame:
    """Tokenise each row's full text without adding special tokens, returning ``doc_id`` and ``token_ids``.

    Null and empty texts produce no tokens. Null and duplicate document ids are preserved. If ``decode`` is set,
    an extra ``decoded`` column holds the text decoded from the token ids.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # A Python worker reuses its copy of a broadcast variable, so this word cache persists across tasks.
    word_cache = docs.sparkSession.sparkContext.broadcast({})
    shared_ids = docs.sparkSession.sparkContext.broadcast(
        encode_shared_chunks(texts, tokenizer, settings, word_cache)
    )

    def encode(batches: Batches) -> Batches:
        encoder = ChunkEncoder(
            tokenizer.value, shared_ids.value, settings.by_word, word_cache.value
        )
        decoder = _Decoder(tokenizer.value) if decode else None
        for batch in split_batches(batches):
            encoded = encoder.encode_texts(
                split_into_chunks(batch["text"], settings.mean_bytes)
            )
            offsets = counts_to_offsets(
                [len(ids) // ID_BYTES for ids in encoded]
            ).astype(np.int32)
            ids = pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(encoded), np.int32)
            )
            result = pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})
            yield result.append_column("decoded", decoder(ids)) if decode else result

    return texts.mapInArrow(
        encode, "doc_id long, token_ids array<int>" + ", decoded string" * decode
    )


def decode_documents(encoded: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """

    def decode(batches: Batches) -> Batches:
        decoder = _Decoder(tokenizer.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decoder(batch["token_ids"])}
            )

    vocab_size = tokenizer.value.get_vocab_size()
    valid_ids = F.filter(
        F.coalesce("token_ids", F.array()),
        lambda token_id: token_id.between(0, vocab_size - 1),
    )
    tokens_df = encoded.select(
        F.col("doc_id").cast("long"), valid_ids.cast("array<int>").alias("token_ids")
    )
    return tokens_df.mapInArrow(decode, "doc_id long, text string")


def encode_shared_chunks(
    texts: DataFrame,
    tokenizer: Broadcast,
    settings: ChunkSettings,
    word_cache: Broadcast | None = None,
) -> dict[bytes, bytes]:
    """Return the token ids of chunks that occur more than once, keyed by chunk digest."""

    def extract_chunks(batch: pa.RecordBatch) -> list[str]:
        return [
            chunk
            for chunks in split_into_chunks(batch["text"], settings.mean_bytes)
            for chunk in chunks
        ]

    def hash_chunks(batches: Batches) -> Batches:
        for chunks in map(extract_chunks, split_batches(batches)):
            sizes = pc.binary_length(pa.array(chunks, pa.string()))
            yield pa.record_batch(
                {"digest": pa.array(map(_digest, chunks), pa.binary()), "size": sizes}
            )

    with scratch_scope(texts.sparkSession):
        digests_df = texts.select("text").mapInArrow(
            hash_chunks, "digest binary, size int"
        )
        duplicates_df = materialize(
            digests_df.groupBy("digest", "size")
            .agg(F.count("*").alias("n"))
            .filter("n > 1")
        )
        top = collect_most_frequent(duplicates_df, "digest", settings.max_shared_chunks)
    shared_digests = set(
        to_objects(top["digest"])[
            np.cumsum(top["size"].to_numpy()) <= settings.max_shared_bytes
        ]
    )
    if not shared_digests:
        return {}

    def find_shared_chunks(batches: Batches) -> Batches:
        missing = set(shared_digests)
        for chunks in map(extract_chunks, split_batches(batches)):
            found = {
                digest: chunk
                for chunk in chunks
                if (digest := _digest(chunk)) in missing
            }
            missing -= found.keys()
            yield pa.record_batch({"chunk": pa.array(found.values(), pa.string())})

    def encode(batches: Batches) -> Batches:
        encoder = ChunkEncoder(
            tokenizer.value, {}, settings.by_word, word_cache and word_cache.value
        )
        for batch in split_batches(batches, "chunk"):
            chunks = to_objects(batch["chunk"])
            yield pa.record_batch(
                {
                    "digest": list(map(_digest, chunks)),
                    "ids": encoder.encode_apart(chunks),
                }
            )

    chunks_df = texts.select("text").mapInArrow(find_shared_chunks, "chunk string")
    distinct_df = chunks_df.repartition(
        get_partition_count(texts.sparkSession), "chunk"
    ).distinct()
    encoded = distinct_df.mapInArrow(encode, "digest binary, ids binary").toArrow()
    return dict(zip(to_objects(encoded["digest"]), to_objects(encoded["ids"])))


def split_into_chunks(texts: pa.Array, mean_bytes: int) -> list[list[str]]:
    """Split each text at character boundaries where the rolling hash of the last 16 bytes is at most a threshold."""
    data, offsets = text_bytes(replace_invalid_utf8(texts))
    rolling_hash = _GEAR_HASH_TABLE.take(data)
    for step in (1, 2, 4, 8):
        rolling_hash[step:] += rolling_hash[:-step] << step
    cut_points = np.flatnonzero(rolling_hash[:-1] <= 0xFFFF // mean_bytes) + 1
    cut_points = cut_points[data[cut_points] & 0xC0 != 0x80]
    # Drop cut points too close to the previous candidate, so that a short repeating pattern stays in one chunk.
    candidates = np.union1d(cut_points, offsets)
    bounds = np.union1d(
        candidates[1:][np.diff(candidates) >= min(MIN_CHUNK_BYTES, mean_bytes // 2)],
        offsets,
    )
    chunks = to_objects(_build_string_array(data, bounds))
    return [
        _merge_mid_word_chunks(chunks[first:last])
        for first, last in pairwise(np.searchsorted(bounds, offsets))
    ]


class ChunkEncoder:
    """Encoder for chunked texts. Token ids are stored as packed int32 bytes for fast splicing."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        shared_ids: Mapping[bytes, bytes],
        by_word: bool,
        word_cache: dict | None = None,
    ):
        added_tokens = pa.array(
            [token.content for token in tokenizer.get_added_tokens_decoder().values()],
            pa.string(),
        )
        added_tokens_intact = (
            len(_word_bounds(*text_bytes(added_tokens))) == len(added_tokens) + 1
        )
        self._shared = shared_ids
        self._by_word = by_word and added_tokens_intact
        self._words = _WordCache(tokenizer, {} if word_cache is None else word_cache)

    def encode_texts(self, texts: Sequence[Sequence[str]]) -> list[bytearray]:
        """Return the token ids of each text, given as a sequence of chunks."""
        ids_by_chunk = {
            chunk: self._shared.get(_digest(chunk))
            for chunks in texts
            for chunk in chunks
        }
        uncached_chunks = [chunk for chunk, ids in ids_by_chunk.items() if ids is None]
        ids_by_chunk.update(zip(uncached_chunks, self.encode_apart(uncached_chunks)))
        encoded = []
        for chunks in texts:
            text, ids, offset = "".join(chunks), bytearray(), 0
            for chunk in chunks:
                if offset:
                    self._join(
                        ids, ids_by_chunk[chunk], text, offset, offset + len(chunk)
                    )
                else:
                    ids += ids_by_chunk[chunk]
                offset += len(chunk)
            encoded.append(ids)
        return encoded

    def encode_apart(self, chunks: Sequence[str]) -> list[bytes]:
        """Encode each chunk independently."""
        if not self._by_word:
            return self._words.all_of(chunks)
        data, offsets = text_bytes(pa.array(chunks, pa.string()))
        bounds = _word_bounds(data, offsets)
        words = _build_string_array(data, bounds).dictionary_encode()
        distinct_ids = pa.array(
            self._words.all_of(to_objects(words.dictionary)), pa.binary()
        )
        ids, ends = text_bytes(distinct_ids.take(words.indices))
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(ends[np.searchsorted(bounds, offsets)].tolist())
        ]

    def _encode(self, text: str) -> bytes:
        return b"".join(
            self._words.all_of(_WORD_PATTERN.findall(text) if self._by_word else [text])
        )

    def _join(
        self, ids: bytearray, next_ids: bytes, text: str, boundary: int, limit: int
    ) -> None:
        """Extend ``ids`` in place to cover ``text[:limit]``, re-encoding a window around the chunk boundary.

        On entry, ``ids`` encodes ``text[:boundary]`` and ``next_ids`` encodes ``text[boundary:limit]``.
        """
        context_size = INITIAL_CONTEXT_SIZE
        while True:
            start = (
                _next_word_end(text, boundary - context_size, boundary)
                if context_size < boundary
                else 0
            )
            end = _next_word_end(text, boundary + context_size // 2, limit)
            tail, head, window = map(
                self._encode,
                (text[start:boundary], text[boundary:end], text[start:end]),
            )
            left_matches = start == 0 or (
                tail and ids.endswith(tail) and window.startswith(tail[:ID_BYTES])
            )
            right_matches = end == limit or (
                head and next_ids.startswith(head) and window.endswith(head[-ID_BYTES:])
            )
            if left_matches and right_matches:
                ids[len(ids) - len(tail) :] = window + next_ids[len(head) :]
                return
            context_size *= 2


class _WordCache:
    """Tokenizer wrapper with a bounded cache of token ids for short strings."""

    def __init__(self, tokenizer: Tokenizer, cache: dict[str, bytes]):
        # A task has one core, so the tokenizer must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, self._known = tokenizer, cache
        # These added tokens work as separators because the texts between them are encoded independently.
        self._separators = [
            (token_id, token.content)
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
            if not (
                token.lstrip
                or token.rstrip
                or token.single_word
                or (token.normalized and tokenizer.normalizer)
            )
        ]

    def all_of(self, texts: Sequence[str]) -> list[bytes]:
        encoded = list(map(self._known.get, texts))
        if None in encoded:
            cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
            for start in range(0, len(cache_misses), WORDS_PER_CALL):
                indices = cache_misses[start : start + WORDS_PER_CALL]
                for index, ids in zip(
                    indices, self._learn([texts[index] for index in indices])
                ):
                    encoded[index] = ids
        return encoded

    def _learn(self, texts: list[str]) -> list[bytes]:
        encoded = self._encode_together(texts) or [
            self._ids(text).tobytes() for text in texts
        ]
        if len(self._known) >= MAX_CACHE_ENTRIES:
            # Frequent words tend to be cached early, so evict the newest half of the entries.
            for _ in range(MAX_CACHE_ENTRIES // 2):
                self._known.popitem()
        self._known.update(
            {
                text: ids
                for text, ids in zip(texts, encoded)
                if len(text) <= MAX_CACHED_WORD_LENGTH
            }
        )
        return encoded

    def _encode_together(self, texts: list[str]) -> list[bytes] | None:
        """Encode texts in a single tokenizer call, at half the cost of one call per text.

        Return None if there is only one text, no separator is available, or a text contains the separator.
        """
        if len(texts) == 1 or not self._separators:
            return None
        separator_id, separator = self._separators[-1]
        ids = self._ids(separator.join(texts))
        bounds = [
            -ID_BYTES,
            *(np.flatnonzero(ids == separator_id) * ID_BYTES).tolist(),
            ids.nbytes,
        ]
        if len(bounds) != len(texts) + 1:
            return None
        data = ids.tobytes()
        return [data[start + ID_BYTES : end] for start, end in pairwise(bounds)]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )


class _Decoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
        )

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        if self._tokenizer.decoder is None:
            # A tokenizer without a decoder joins tokens with spaces, which Arrow can do for a whole batch at once.
            return pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, self._tokens.take(ids.values)),
                " ",
            )
        return pa.array(
            [self._tokenizer.decode(row.tolist(), False) for row in to_objects(ids)],
            pa.string(),
        )


def _digest(chunk: str) -> bytes:
    return xxhash.xxh3_128_digest(chunk.encode())


def _build_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte positions of word boundaries, including ``offsets``.

    A boundary is where punctuation follows a letter, or ASCII whitespace follows a character known not to be whitespace.
    """
    is_space = (data == 32) | (data - 9 < 5)
    ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    is_ambiguous = (data.take(ends - 2, mode="clip") == 0xC2) | (
        data.take(ends - 3, mode="clip") - 0xE1 < 3
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    punct_positions = (
        np.flatnonzero(np.logical_or.reduce([data[1:] == punct for punct in b".,:;!?"]))
        + 1
    )
    is_boundary[punct_positions[(data[punct_positions - 1] | 32) - ord("a") < 26]] = (
        True
    )
    is_boundary[ends[~is_ambiguous]] = is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _next_word_end(text: str, start: int, limit: int) -> int:
    match = _WORD_END_PATTERN.search(text, start, limit)
    return match.start() if match else limit


def _merge_mid_word_chunks(chunks: Iterable[str]) -> list[str]:
    """Merge each chunk with no word end into the previous one, to avoid re-encoding a long word at every boundary."""
    groups: list[list[str]] = []
    for chunk in chunks:
        if not groups or _WORD_END_PATTERN.search(chunk):
            groups.append([])
        groups[-1].append(chunk)
    return ["".join(group) for group in groups]
