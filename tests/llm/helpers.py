"""Builders for small test corpora. All texts in these tests are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendstar.llm.corpus import CORPUS_TABLES

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
COMMON_WORDS = "the of and to in is it".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted label size name row lot draw count start end target copies shard slot bucket task content "
    "tree fingerprint node digest component_id kept n_shingles tokens token_ids document bytes n key a b"
).split()


def generate_words(num_words, seed):
    """Generate ``num_words`` synthetic words, about 30% of which are stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]


def generate_prose(num_words, seed):
    """Generate ``num_words`` words of text, with eight words per sentence and three sentences per paragraph."""
    words = generate_words(num_words, seed)
    sentences = [
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, num_words, 8)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def table(spark, schema, rows, partitions=3):
    """Create a DataFrame from tuples with the given number of partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(partitions)


def make_documents(spark, texts, partitions=3):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, "doc_id long, text string", list(enumerate(texts)), partitions)


EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "web"),
    (3, " \t\n", "web"),
    (4, generate_prose(40, 1), "web"),
    (4, generate_prose(40, 1), "web"),
    (5, generate_prose(40, 1), None),
    (None, generate_prose(30, 2), "books"),
    (None, None, "books"),
    (-7, "Ünï\x00cöde 漢字 😀", "books"),
    (8, generate_prose(200_000, 3), "books"),
    (9, "z" * 300_000, "web"),
]


def make_edge_case_documents(spark):
    """Create documents with nulls, empty and very long texts, duplicates, and conflicting or dotted column names."""
    docs = table(spark, "doc_id long, text string, source string", EDGE_CASE_ROWS)
    return docs.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query against the corpus in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in CORPUS_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def uses_python_workers(df):
    """Return whether the physical plan of ``df`` requires Python workers on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
