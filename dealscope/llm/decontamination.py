"""Benchmark contamination detection for training documents, using only built-in Spark functions.

1. Texts are split into sliding windows of roughly an item's length, and each window gets a 64-bit SimHash of its
   words (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).
2. Each fingerprint is split into four blocks. Two fingerprints within Hamming distance ``radius`` have a block that
   differs in at most ``radius // 4`` bits, so indexing all such variants of the items' blocks finds every window
   within the radius.
3. The passage around each hit is verified against the item by exact shingle overlap. Shingles are weighted by
   inverse item frequency, so shared template text contributes little.

Only the candidate passages are shuffled, never the full corpus.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.sieve import exclude_doc_ids
from dealscope.operators.frames import union_all
from dealscope.runtime import materialize, scratch_scope

BLOCKS, BLOCK_BITS = 4, 16
# Maps each window size in words to its stride in a document. Sizes are odd to avoid ties in the majority vote.
WINDOW_STEPS = {size: max(1, size // 4) for size in (1, 3, 5, 7, 9, 15, 23, 31, 39)}
# Limit the word hashes fed into each adder layer to keep the generated methods short.
VOTES_PER_LAYER = 13
# Maximum index rows per broadcast. Larger benchmarks are searched in multiple passes.
MAX_INDEX_ROWS = 2_000_000


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching benchmark items.

    Attributes:
        shingle_words: the number of words per shingle. Shorter items are skipped, as they could match by chance.
        min_similarity: the minimum fraction of an item's shingle weight that a single passage must contain.
        radius: the maximum Hamming distance between two window fingerprints.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``similarity`` for each item (``item_id``, ``text``) found in a document.

    Words are case-insensitive runs of letters and digits, so whitespace and punctuation are ignored. Verbatim
    occurrences are always found. Null and empty texts on either side match nothing. Items with identical words
    are all reported. Rows with the same id, including null, are grouped and reported with their best match.
    """
    with scratch_scope(docs.sparkSession) as keep:
        tokenized = benchmark.select(
            "item_id", extract_words(F.col("text")).alias("words")
        )
        tokenized = tokenized.withColumn("item", F.xxhash64("words")).filter(
            F.size("words") >= settings.shingle_words
        )
        items = materialize(
            _with_window_size(tokenized.select("item", "words").distinct(), settings)
        )
        n_items, n_words, sizes = items.agg(
            F.count("*"), F.sum(F.size("words")), F.collect_set("size")
        ).first()
        weights = materialize(_shingle_weights(items, n_items, settings))

        # An item's word count is an upper bound on both its window count and its shingle count.
        n_passes = max(
            1,
            ceil(
                (n_words or 0)
                * BLOCKS
                * len(_block_flip_masks(settings))
                / MAX_INDEX_ROWS
            ),
        )
        pass_results = []
        for pass_index in range(n_passes):
            in_pass = F.pmod("item", F.lit(n_passes)) == pass_index
            passages = _find_candidate_passages(
                docs, items.filter(in_pass), sorted(sizes), settings
            )
            pass_results.append(
                materialize(
                    _verify_candidates(passages, weights.filter(in_pass), settings)
                )
            )
        matches = union_all(pass_results).join(
            tokenized.select("item", "item_id"), "item"
        )
        return keep(
            matches.groupBy("doc_id", "item_id").agg(
                F.max("similarity").alias("similarity")
            )
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items``, and best-matching ``item_id`` and ``similarity``.

    Ties are broken by the smallest item id.
    """
    summary = (
        find_benchmark_matches(docs, benchmark, settings)
        .groupBy(F.col("doc_id").alias("matched_id"))
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
                "item_id"
            ),
            F.max("similarity").alias("similarity"),
        )
    )
    flagged = docs.select("doc_id").join(
        summary, F.col("doc_id").eqNullSafe(F.col("matched_id")), "left"
    )
    return flagged.select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "item_id",
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` flags, preserving all columns."""
    return exclude_doc_ids(docs, find_benchmark_matches(docs, benchmark, settings))


def extract_words(text: Column) -> Column:
    # Uppercasing also normalises equivalent spellings such as ß and SS.
    return F.regexp_extract_all(F.upper(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def simhash(hashes: Column) -> Column:
    """Compute the SimHash fingerprint of an odd number of hashes by bitwise majority vote."""

    def append_majority_bit(fingerprint: Column, bit: Column) -> Column:
        ones = F.aggregate(
            hashes, F.lit(0), lambda count, value: count + F.getbit(value, bit)
        )
        return F.shiftleft(fingerprint, 1).bitwiseOR(
            (2 * ones > F.size(hashes)).cast("long")
        )

    return F.aggregate(
        F.sequence(F.lit(63), F.lit(0)), F.lit(0).cast("long"), append_majority_bit
    )


def fingerprint_windows(texts: DataFrame) -> DataFrame:
    """Explode word ``hashes``, ``size`` and ``step`` into one row per window, with ``start`` and ``fingerprint``.

    Equivalent to :func:`simhash`, but fast enough for a full corpus: a bit-sliced adder circuit counts the votes
    for all 64 bits at once in generated code. The circuit is sized for the largest window. Smaller windows are
    padded with equal numbers of all-zero and all-one hashes, which leaves each majority unchanged.
    """
    max_size = max(WINDOW_STEPS)
    votes = [
        f"coalesce(IF({i} < size, get(hashes, start + {i}), NULL), {-(i % 2)}L)"
        for i in range(max_size)
    ]
    payload = F.when(F.col("size") > 0, F.struct(*texts.drop("hashes", "step").columns))
    starts = F.expr(
        "IF(size(hashes) >= size, sequence(0, size(hashes) - size, step), NULL)"
    )
    windows = texts.select(
        payload.alias("carried"), "hashes", "size", F.explode(starts).alias("start")
    )
    # Spark generates a separate Java method for a projection only if it references each input twice. As a single
    # method, the circuit would be too large for the JVM to JIT-compile and would run many times slower.
    passthrough_exprs = [
        "coalesce(carried, carried) AS carried",
        "start | start AS start",
    ]
    wires_by_digit: dict[int, list[str]] = {}
    while votes or any(len(names) > 1 for names in wires_by_digit.values()):
        wires = _adder_layer(wires_by_digit, finishing=not votes) + [
            (0, vote) for vote in votes[:VOTES_PER_LAYER]
        ]
        votes, wires_by_digit = votes[VOTES_PER_LAYER:], defaultdict(list)
        wire_exprs = [f"{expr} AS wire_{i}" for i, (_, expr) in enumerate(wires)]
        windows = windows.selectExpr(
            *passthrough_exprs, *(["hashes", "size"] if votes else []), *wire_exprs
        )
        for i, (digit, _) in enumerate(wires):
            wires_by_digit[digit].append(f"wire_{i}")

    # Compare the vote counts with the majority threshold, starting from the least significant bit.
    majority_expr = "-1L"
    for digit, (name,) in sorted(wires_by_digit.items()):
        majority_expr = f"({name} {'&' if (max_size // 2 + 1) >> digit & 1 else '|'} {majority_expr})"
    return windows.selectExpr("carried.*", "start", f"{majority_expr} AS fingerprint")


def join_within_radius(
    windows: DataFrame, item_windows: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Join ``windows`` to ``item_windows`` of the same ``size`` whose ``fingerprint`` is within the Hamming radius.

    Each pair is returned once per matching block. ``item_windows`` is broadcast and read twice, so it should be
    small and materialized.
    """

    def explode_block_keys(flip_mask: Column) -> Column:
        def build_block_key(block: int) -> Column:
            bits = F.shiftrightunsigned("fingerprint", block * BLOCK_BITS).bitwiseAND(
                (1 << BLOCK_BITS) - 1
            )
            return (F.col("size") * BLOCKS + block) * (
                1 << BLOCK_BITS
            ) + bits.bitwiseXOR(flip_mask)

        return F.explode(F.array(*map(build_block_key, range(BLOCKS))))

    # The index has dozens of rows per window, so store only the fingerprint under each key.
    flip_masks = F.explode(F.lit(_block_flip_masks(settings)))
    index = (
        item_windows.select("size", "fingerprint")
        .distinct()
        .withColumn("change", flip_masks)
    )
    index = index.select(
        explode_block_keys(F.col("change")).alias("key"),
        F.col("fingerprint").alias("match"),
    )
    hits = windows.withColumn("key", explode_block_keys(F.lit(0))).join(
        F.broadcast(index), "key"
    )
    hits = hits.filter(F.expr("bit_count(fingerprint ^ match)") <= settings.radius)
    item_details = item_windows.withColumnRenamed("fingerprint", "match").drop("size")
    return hits.join(F.broadcast(item_details), "match").drop("key", "match")


def _adder_layer(
    wires_by_digit: dict[int, list[str]], finishing: bool
) -> list[tuple[int, str]]:
    """Reduce every three wires of a binary digit (or the last two, when ``finishing``) to a sum and a carry."""
    outputs = []
    for digit, names in wires_by_digit.items():
        while len(names) >= 3:
            a, b, c, *names = names
            outputs += [
                (digit, f"{a} ^ {b} ^ {c}"),
                (digit + 1, f"({a} & {b}) | ({c} & ({a} | {b}))"),
            ]
        if (
            finishing
            and len(wires_by_digit[digit]) == 2
            and all(len(wires_by_digit[i]) == 1 for i in range(digit))
        ):
            outputs += [(digit, " ^ ".join(names)), (digit + 1, " & ".join(names))]
        else:
            outputs += [(digit, f"{name} | {name}") for name in names]
    return outputs


def _block_flip_masks(settings: MatchSettings) -> list[int]:
    """Return all XOR masks that flip at most ``radius // BLOCKS`` bits of a block."""
    flip_counts = range(settings.radius // BLOCKS + 1)
    return [
        sum(1 << bit for bit in bits)
        for count in flip_counts
        for bits in combinations(range(BLOCK_BITS), count)
    ]


def _with_window_size(items: DataFrame, settings: MatchSettings) -> DataFrame:
    """Add the largest window ``size`` such that any span long enough to match contains a full document window."""
    overlap = settings.shingle_words - 1
    shortest_match = (
        F.ceil((F.size("words") - overlap) * settings.min_similarity) + overlap
    )
    valid_sizes = (
        F.when(shortest_match >= size + step - 1, size)
        for size, step in WINDOW_STEPS.items()
    )
    return items.withColumn("size", F.greatest(F.lit(1), *valid_sizes))


def _shingles(settings: MatchSettings) -> Column:
    """Return the distinct shingles of the ``words`` column."""
    last_start = F.greatest(F.size("words") - settings.shingle_words + 1, F.lit(1))
    starts = F.sequence(F.lit(1), last_start)
    length = settings.shingle_words
    return F.array_distinct(
        F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice("words", start, length))
        )
    )


def _shingle_weights(
    items: DataFrame, count: int, settings: MatchSettings
) -> DataFrame:
    """Return ``item``, ``shingle`` and ``weight``, the inverse item frequency (IDF) normalised to sum to 1 per item."""
    shingles = items.select("item", F.explode(_shingles(settings)).alias("shingle"))
    idf = materialize(
        shingles.groupBy("shingle").agg(F.log1p(count / F.count("*")).alias("rarity"))
    )
    weighted = shingles.join(idf.hint("merge"), "shingle")
    return weighted.selectExpr(
        "item", "shingle", "rarity / sum(rarity) OVER (PARTITION BY item) AS weight"
    )


def _find_candidate_passages(
    docs: DataFrame, items: DataFrame, sizes: list[int], settings: MatchSettings
) -> DataFrame:
    """Return ``doc_id``, ``item`` and each candidate ``passage``, with a margin to allow for inserted words."""
    hashes = F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")
    item_windows = items.select("item", F.size("words").alias("length"), hashes, "size")
    item_windows = item_windows.withColumn(
        "offset", F.expr("explode(sequence(0, length - size))")
    )
    fingerprint = simhash(F.expr("slice(hashes, offset + 1, size)"))
    item_windows = materialize(
        item_windows.withColumn("fingerprint", fingerprint).drop("hashes")
    )

    steps = F.create_map(
        *(F.lit(value) for size in sizes for value in (size, WINDOW_STEPS[size]))
    )
    texts = docs.select("doc_id", extract_words(F.col("text")).alias("words")).select(
        "*", hashes
    )
    windows = fingerprint_windows(
        texts.select("*", F.explode(steps.cast("map<int, int>")).alias("size", "step"))
    )

    margin = F.ceil(F.col("length") / 4)
    passage_start = F.greatest(
        F.col("start") - F.col("offset") - margin, F.lit(0)
    ).cast("int")
    passage = F.concat_ws(
        " ",
        F.slice("words", passage_start + 1, (F.col("length") + 2 * margin).cast("int")),
    )
    return (
        join_within_radius(windows, item_windows, settings)
        .select("doc_id", "item", passage.alias("passage"))
        .distinct()
    )


def _verify_candidates(
    passages: DataFrame, weights: DataFrame, settings: MatchSettings
) -> DataFrame:
    return (
        passages.select(
            "doc_id",
            "item",
            F.xxhash64("passage").alias("place"),
            F.split("passage", " ").alias("words"),
        )
        .select(
            "doc_id", "item", "place", F.explode(_shingles(settings)).alias("shingle")
        )
        .join(F.broadcast(weights), ["item", "shingle"])
        .groupBy("doc_id", "item", "place")
        .agg(F.round(F.sum("weight"), 9).alias("similarity"))
        .filter(F.col("similarity") >= settings.min_similarity)
        .drop("place")
    )
