"""Synthetic test corpora and simple reference implementations for validating the operators."""

from __future__ import annotations

import random
import re
import string
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.tables import DOCUMENTS
from tests.support import create_arrow_table

SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion ly wh sh".split(),
    "de": "sch ein ung ch keit zu ver lich ü ä pf tz au ge".split(),
    "fr": "eau ou é è ment que oi ai eux ç ier aux elle ê".split(),
    "es": "os ción ad ñ do ja ci ía rr ue ó mente bo ga".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !!",
    "Two WORDS",
    "two\nwords ",
    "É é İ ß no\u00a0break 😀😀 漢字 e\u0301 \x00 \ufeff",
    "<s> </s> <unk> <|endoftext|>  it's   '",
    "same " * 3000,
    "z" * 70_000,
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "draw",
    "size",
    "node",
    "root",
    "kept",
    "count",
    "digest",
    "spans",
    "score",
    "length",
    "rank",
    "a.b",
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words with random tokens."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"w{rng.getrandbits(30)}"
    return " ".join(words)


def generate_documents_with_edge_cases(
    num_regular_docs: int = 120, seed: int = 0
) -> list[tuple]:
    """Generate (doc_id, text, lang, source) rows, a third from one source, ending with unlabelled `EDGE_CASE_TEXTS`."""
    rng, langs = random.Random(seed), list(SYLLABLES)
    rows = [
        (generate_text(rng, rng.randint(20, 500), langs[n % 4]), langs[n % 4])
        for n in range(num_regular_docs)
    ]
    rows += [(text, None) for text in EDGE_CASE_TEXTS]
    sources = ["hot", "hot", None, "", "Zed", "é"]
    return [
        (3 * n - 5, *row, sources[n % 6] if n % 50 else "tiny")
        for n, row in enumerate(rows)
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, DOCUMENTS.schema)
    ).repartition(3)


def create_documents_from_texts(spark: SparkSession, texts: list) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def write_table(
    data_dir: Path, table: pa.Table | list[tuple], table_name: str = "documents"
) -> str:
    """Write a Parquet table to `data_dir` and return the directory. Lists of tuples use the documents schema."""
    data_dir.mkdir(exist_ok=True)
    table = (
        table
        if isinstance(table, pa.Table)
        else create_arrow_table(table, DOCUMENTS.schema)
    )
    pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def stored_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))


def get_shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def find_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
