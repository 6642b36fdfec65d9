"""Synthetic edge-case texts and DataFrame helpers for testing the corpus operators."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = (
    "ta",
    "ren",
    "ö",
    "mi",
    "Sch",
    "lou",
    "ción",
    "the",
    "ing",
    "qu",
    "è",
    "ber",
)

# Names that collide with output or intermediate columns, including case variants and names that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "Range",
        "host",
        "hash",
        "ids",
        "SCORE",
        "size",
        "length",
        "offset",
        "kept",
        "node",
        "group",
    ),
    *(
        "n_tokens",
        "n_words",
        "fingerprint",
        "shard",
        "slot",
        "verdict",
        "stack",
        "rank",
        "a.b",
        "back`tick",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic pseudo-random text with `num_words` synthetic words."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  leading, trailing  and   inner   \n\n spaces \n ",
    "It's they'LL 12345 3.14 a.b,c ...,,, e.g. x'd",
    "ÉCOLE École école İstanbul ΟΔΟΣ Straße é ́a",
    "no break   wide　space   line\x85next \x1c\x1f \x00 nul",
    "東京都に住む 🧿🧿 👩‍👩‍👧 مرحبا",
    "<|endoftext|> a<|startoftext|>b <s></s> <unk> <0x0A> ▁ a▁b",
    "a" * 1001 + " " * 333 + "=" * 500 + "ab" * 300,
    generate_text(1, 30),
    generate_text(1, 30),
    generate_text(2, 30_000),
]


def table(spark: SparkSession, rows, schema_ddl: str) -> DataFrame:
    """Create a JVM-backed DataFrame from tuples, so reading it does not start Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_documents(
    spark: SparkSession, texts, source: str | None = "site"
) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    rows = [(doc_id, text, source) for doc_id, text in enumerate(texts)]
    return table(spark, rows, "doc_id long, text string, source string")


def with_clashes(frame: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMNS`."""
    return frame.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_physical_plan(frame: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(frame: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan sends rows to Python workers."""
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(frame)))
