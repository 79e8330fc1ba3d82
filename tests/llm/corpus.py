"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

# Null and duplicate ids, duplicate rows, and texts that are null, blank or have unusual characters.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-4, "one"),
    (-5, "Ünï\u00a0cödé\u2003ＴＥＸＴ 😀 \x00 \x1c İß ΟΔΟΣ e\u0301"),
    (-6, "the very same row, twice"),
    (-6, "the very same row, twice"),
    (-7, "one id"),
    (-7, "with two texts"),
    (None, "a text without an id"),
    (None, None),
]


def generate_text(seed, n_words):
    """Generate random words with negligible overlap between different seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéghiklmnoprstu", k=6)) for _ in range(n_words)
    )


def replace_words(text, positions, prefix):
    """Replace the words at ``positions`` with ``<prefix>-<position>``."""
    words = text.split(" ")
    return " ".join(
        f"{prefix}-{i}" if i in positions else word for i, word in enumerate(words)
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), DOCUMENT_SCHEMA
    )


def read_sample_rows(tables):
    """Read the sample documents as (doc_id, text) tuples."""
    table = pq.read_table(f"{tables}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
