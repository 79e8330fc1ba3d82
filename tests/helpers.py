"""Helpers for building small test inputs and comparing results. All values are synthetic."""

import gzip
from collections import Counter
from datetime import date

import duckdb

from citemill import schemas
from citemill.queries.catalog import get_sql_statements
from citemill.sources.tables import TABLE_SCHEMAS, table_path

_DEFAULTS = {
    "doi": "",
    "date_revised": None,
    "year": "2019",
    "journal_issn": "",
    "journal_title": "",
    "title": "A title",
    "abstract": "An abstract.",
    "grants": [],
    "mesh": ["D1"],
    "chemical": [],
    "source_file": "f1",
    "record_no": 1,
}


def revision(pmid, doi="", revised=None, **fields):
    """Build a staged row; ``revised`` is the revision year."""
    date_override = {"date_revised": date(revised, 1, 1)} if revised else {}
    return {"pmid": pmid, **_DEFAULTS, "doi": doi, **date_override, **fields}


def make_revisions_df(spark, rows):
    return spark.createDataFrame(list(rows), schemas.REVISION_SCHEMA)


def make_xml_record(pmid=1, citation="", article="", data="", doi=None):
    """Build an XML record with optional extra XML in its citation, article and data elements."""
    if doi is not None:
        data += (
            f'<ArticleIdList><ArticleId IdType="doi">{doi}</ArticleId></ArticleIdList>'
        )
    return (
        f'<PubmedArticle><MedlineCitation><PMID Version="1">{pmid}</PMID>{citation}'
        f"<Article>{article}</Article></MedlineCitation>"
        f"<PubmedData>{data}</PubmedData></PubmedArticle>"
    )


def make_xml_document(*elements):
    """Return the bytes of a citation file that references an unreachable DTD."""
    return (
        '<?xml version="1.0" encoding="utf-8"?>\n'
        '<!DOCTYPE PubmedArticleSet SYSTEM "https://dtd.invalid/citations.dtd">\n'
        "<PubmedArticleSet>\n" + "\n".join(elements) + "\n</PubmedArticleSet>\n"
    ).encode()


def write_citation_file(folder, name, *elements):
    """Write a citation file, gzipped if ``name`` ends in .gz, and return the directory path."""
    folder.mkdir(exist_ok=True)
    content = make_xml_document(*elements)
    (folder / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    return str(folder)


def get_file_stats(folder):
    """Return the mtime and size of every file under ``folder``, to check that none changed."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {path: (path.stat().st_mtime_ns, path.stat().st_size) for path in files}


def to_multiset(rows):
    """Convert a DataFrame, an Arrow table or tuples to a multiset of rows."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if hasattr(rows, "to_pylist"):
        rows = [row.values() for row in rows.to_pylist()]
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_duckdb_query(name, tables):
    """Run the named query's SQL in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            conn.read_parquet(table_path(tables, table)).create_view(table)
        return conn.sql(get_sql_statements()[name]).to_arrow_table()


def collect_sorted_column(df, column):
    return sorted(row[0] for row in df.select(column).collect())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
