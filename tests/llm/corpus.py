"""Small, fully synthetic corpora for tests."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.tables import CORPUS_SCHEMAS
from dealscope.operators.frames import literal_frame
from tests.support import write_rows

# Column names that the operators use internally.
CLASHING_NAMES = """
    block component_id core count digest draw fingerprint group hashes host id is_target item item_id kept key
    load log_weight n n_tokens node parent payload position row score size spans start target vote word words
""".split()


def generate_text(
    rng: Random, num_words: int, syllables: str = "ka lo mi nu re sa ti vo be da"
) -> str:
    """Generate random text in which a few words are frequent and most are rare."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(rng: Random, text: str, num_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def plain_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with null, empty, blank, very long and duplicate texts, and null, extreme and duplicate ids."""
    rng = Random(1)
    duplicate_text = generate_text(rng, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "Word"),
        (9005, "word"),
        (
            9006,
            "\N{NO-BREAK SPACE}Été  İSTANBUL\x1cß \N{GRINNING FACE} 漢字\x00 e\N{COMBINING ACUTE ACCENT}\n",
        ),
        (9007, generate_text(rng, 60_000)),
        (9008, "x" * 30_000),
        (9009, duplicate_text),
        (9009, duplicate_text),
        (9010, "again " * 300),
        (None, generate_text(rng, 30)),
        (None, None),
        (-(2**63), generate_text(rng, 25)),
        (2**62 + 1, generate_text(rng, 25)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CLASHING_NAMES if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions in operators."""
    return with_clashing_columns(
        literal_frame(spark, rows, "doc_id long, text string").coalesce(3)
    )


def write_corpus(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all corpus tables to ``folder`` and return its path. Tables that are not provided are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}
