"""Small test corpora. All texts, pages and vectors, including corrupted ones, are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from askmill.llm.frames import arrow_schema
from askmill.sources.tables import create_small_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "block count depth digest draw edits end item_id key label n_tokens original payload place"
    " range rank rejected row score shingles size start taken weight dotted.name"
).split()

SYLLABLES = {
    "aa": "ka ki ku ta ti tu ma mi mu ra".split(),
    "bb": "sch ber gen lich dorf wel zög hüb".split(),
    "cc": "до ре ми фа соль ля си при".split(),
}


def words(rng: random.Random, n_words: int, lang: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate random text in a synthetic language."""
    return " ".join(words(rng, n_words, lang))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns with names that the operators also use."""
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with a few partitions and extra conflicting columns."""
    return with_conflicting_columns(
        create_small_table(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = arrow_schema(ddl)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
