"""Test data and helpers for the corpus operators. All text here is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from funnelcast.operators.frames import create_small_dataframe
from tests.support import get_data_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "best chance component_id copies count digest key kept length n_chars n_tokens node occurrence origin part "
    "payload pool position rank root row run score segment share size system tokens unit weight width"
).split()


def random_text(num_words: int, seed: int, alphabet: str = "aeinorst") -> str:
    """Generate a reproducible string of random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def edge_case_texts() -> list[str | None]:
    """Return null, blank, short, non-ASCII and very long texts, including exact and near duplicates."""
    base_text = random_text(400, 1)
    return [
        *(
            None,
            "",
            " \t\n\x0b\x0c\r",
            "12 34 !",
            "a",
            "A b",
            "a\nB",
            "ab",
            "a\u00a0b",
            "İ Σ ΟΔΟΣ é e\u0301 😀 语言",
        ),
        *(
            "it's <|endoftext|> </s> x<|startoftext|>y",
            "x" * 40_000,
            random_text(70_000, 2),
            "spam " * 9_000,
        ),
        *(
            base_text,
            base_text,
            base_text.replace(" ", "  "),
            base_text.upper(),
            base_text + " more",
            "other " + base_text,
        ),
        *(random_text(5 * seed, seed) for seed in range(3, 40)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_small_dataframe(spark, padded_rows, DOCUMENT_SCHEMA)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("clash") for name in (*COLLIDING_COLUMNS, "odd.name")}
    )


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").to_pylist()


def brute_force_component_ids(ids: list[int], is_linked) -> list[int]:
    """Return the minimum ID in each index's connected component, where ``is_linked(i, j)`` defines the edges."""
    components = [{index} for index in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and is_linked(i, j):
                merged = components[i] | components[j]
                for index in merged:
                    components[index] = merged
    return [
        min(
            (ids[member] for member in component if ids[member] is not None),
            default=None,
        )
        for component in components
    ]
