"""Small synthetic corpora and shared helpers for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.sources.tables import table_path
from tests.comparing import collect_rows

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc row words line lines tokens removed remainder size count value format kind found score unit matches spans "
    "leader fingerprint copy piece length start offset label draw w i a.b"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate deterministic text of alphabetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "w" + str(word_id).translate(str.maketrans("0123456789", "ghijklmnop"))
        for word_id in word_ids
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "One"),
    (9005, "ÄPFEL und Birnen 😀 漢字 İstanbul ΟΔΟΣ\x00 é \x1c <|endoftext|>"),
    (9006, generate_text(9006, 60)),
    (9006, generate_text(9006, 60)),
    (9007, generate_text(9007, 60)),
    (9007, generate_text(9008, 60)),
    (None, generate_text(9009, 60)),
    (None, None),
    (-(2**63), generate_text(9010, 60)),
    (2**63 - 1, generate_text(9011, 70_000)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], id_column: str = "doc_id"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that conflict with the operators' internal names."""
    schema = pa.struct({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_struct_array(pa.array(list(rows), schema))
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )


def make_labels_df(
    spark: SparkSession, label_column: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"doc_id long, {label_column} int"
    ).withColumn("text", F.lit("extra"))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def read_documents(data_dir: str) -> list[Document]:
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in collect_rows(df)}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "MapInArrow", "Pandas"))
