"""Synthetic texts and tables for the corpus tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOC_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns, plus some that need quoting.
COLLIDING_COLUMNS = (
    *"row key doc version lines dropped figures hash depth slot origin size rank place count digest page".split(),
    *("_range", "_place", "a.b", "two words"),
)

# Fragments that tokenizers treat specially: whitespace, punctuation, combining marks, contractions and special tokens.
_EDGE_CASE_FRAGMENTS = [
    *" \n \n\t\r\x0b\x00\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000\u0301\u2581'.,#7aΣßİéあ雲🙂",
    *(
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "the",
        " the",
        "Word",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
    ),
    *("J\u030c", "<|ENDOFTEXT|>", "=\u0338"),
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=12).map(
    "".join
) | st.text(max_size=12)

_SYLLABLES = (
    "ba be bi bo ka ke ki lo lu ma mi na ne no ra re ri sa se ta te to vé zü".split()
)
_COMMON_WORDS = "the of and to in is it that for with".split()


def prose(n_words: int, seed: object = 0) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOC_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each of `COLLIDING_COLUMNS`, with the column name as its value."""
    return df.select("*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMNS])


def preserves_colliding_columns(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_sample_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_reference_query(statement: str, data_dir: Path, table_name: str) -> Counter:
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / f"{table_name}.parquet")).create_view(
            table_name
        )
        return Counter(connection.sql(statement).fetchall())


def label_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the label of its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    return {node: find_root(node) for node in parent}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
