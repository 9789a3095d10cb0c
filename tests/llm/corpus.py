"""Helpers for building text tables. All text is synthetic test data."""

import random

import pyarrow.parquet as pq

from haulsight.llm.tables import SCHEMAS
from tests.building import make_arrow_table, make_df

# Each synthetic language builds its words from its own set of syllables.
SYLLABLES = {
    "aa": "ka lo mi ta nu ri se po ha vi".split(),
    "bb": "zür sch ach tze ung ber eich gst pfl öd".split(),
    "cc": "ра то ни ку ве зо ля ми шу де".split(),
}


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng: random.Random, word_count: int, lang: str = "aa") -> str:
    return " ".join(words(rng, word_count, lang))


def table(spark, name: str, rows: list):
    return make_df(spark, SCHEMAS[name], rows)


def make_documents(spark, texts: list):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "documents", list(enumerate(texts)))


def with_clashing_columns(df, *names: str):
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def write_tables(folder, **tables: list) -> str:
    """Write all text tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)
