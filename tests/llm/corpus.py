"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni nu ra ri ru".split(),
    "bo": "bör del gos vel möm des bel gom vös lod".split(),
    "zh": "жа ло ми ду пе со ва ны".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "12345 !!! ...",
    "\x00\x01 nul and\x1fcontrols\x7f",
    "日本語のテキスト。 Ünïcödé\u00a0İstanbul e\u0301 😀😀",
]


def generate_text(seed, num_words: int, language: str = "ka") -> str:
    """Generate a text of random words with two to four syllables each."""
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def perturb_text(text: str, seed, edit_rate: float) -> str:
    """Replace, drop or duplicate each word with probability ``edit_rate``."""
    rng = random.Random(seed)
    edits = (
        lambda word: f"{word}{rng.randrange(50)}",
        lambda word: "",
        lambda w: f"{w} {w}",
    )
    return " ".join(
        rng.choice(edits)(word) if rng.random() < edit_rate else word
        for word in text.split()
    )


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, numbered from 0 unless ``ids`` is given."""
    rows = [
        {"doc_id": i, "text": text} for i, text in zip(ids or range(len(texts)), texts)
    ]
    return make_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(names, lit("mine")))


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        table = pa.Table.from_pylist(tables.get(name, []), arrow_schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
