"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.llm.ragged import Ragged

# Covers blank texts, unusual whitespace, multi-byte characters and a literal special token.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "x",
    "it's  they'll ''s 'd\n'm we've'RE",
    "naïve café  　ωμέγα 数字123 ½ \u0085end \x1c\x00 ",
    "👩‍👩‍👧 é ",
    "a <|endoftext|><|endoftext|>'s b  <|endoftext",
    "|> aaaaaaaaa ========== 00000",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    fields row key found spans kept score n_tokens matches license draw slice rank count offset
    sequence_id length ids start variant bucket size class_id host n copies target weight end
""".split()


def make_random_text(seed: int, n_words: int) -> str:
    """Generate a text of random lowercase words that rarely repeat."""
    rng = random.Random(seed)
    letters = "abcdefghilmnorstué"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_ragged_texts(texts: Iterable[str | None]) -> Ragged:
    return Ragged.of_binary(pa.array(texts, pa.string()))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ids and texts, plus columns whose names collide with operator columns."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_cols = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_cols, F.lit("own")))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a duplicate row, and duplicate, null and extreme ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_random_text(1, 120_000)),
        *[(21, make_random_text(2, 40))] * 2,
        (21, make_random_text(3, 30)),
        (None, make_random_text(4, 25)),
        (-(2**63), make_random_text(5, 700)),
        (2**63 - 1, make_random_text(2, 40)),
    ]
