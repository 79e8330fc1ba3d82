"""Normalize the collection into tables for joining articles by subject heading, substance or grant.

::

    articles/                   one row per pmid, with the eight scalar fields
    mesh/  chemical/  grants/   pmid, item, position
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemill.functions.citation import doi_key
from citemill.functions.fields import CITATION_FIELDS
from citemill.functions.text import drop_empty_items, null_to_empty
from citemill.operators.dedup import latest_per_pmid
from citemill.schemas import ARTICLE_SCHEMA, LINK_SCHEMA, LIST_FIELDS
from citemill.sinks.parquet import replacing
from citemill.workspace import pin, temporary_pins


def explode_list_field(articles: DataFrame, field: str) -> DataFrame:
    """Explode an array column into its distinct non-empty items, numbered by first occurrence."""
    exploded = articles.select(
        "pmid", F.posexplode(F.array_distinct(drop_empty_items(field)))
    )
    return exploded.select(
        "pmid", F.col("col").alias("item"), (F.col("pos") + 1).alias("position")
    )


@dataclass(frozen=True)
class RelatedTables:
    """The article table and its three link tables, stored under ``path``."""

    spark: SparkSession
    path: str

    @temporary_pins()
    def replace(self, citations: DataFrame) -> None:
        """Overwrite all tables with the latest revision of each article in ``citations``.

        The four tables are swapped in together to preserve referential integrity. A failure
        leaves the previous tables in place.
        """
        latest = pin(latest_per_pmid(citations).select(*CITATION_FIELDS), "latest")
        with replacing(self.spark, self.path) as folder:
            latest.drop(*LIST_FIELDS).write.parquet(f"{folder}/articles")
            for field in LIST_FIELDS:
                explode_list_field(latest, field).write.parquet(f"{folder}/{field}")

    def articles(self) -> DataFrame:
        """Read the article table."""
        return self.spark.read.schema(ARTICLE_SCHEMA).parquet(f"{self.path}/articles")

    def links(self, kind: str) -> DataFrame:
        """Read the link table for ``kind``: ``mesh``, ``chemical`` or ``grants``."""
        return self.spark.read.schema(LINK_SCHEMA).parquet(f"{self.path}/{kind}")

    def linked(self) -> DataFrame:
        """Join each link to its article's DOI, year and ISSN. Unlinked articles get kind 'none'."""
        link_tables = [
            self.links(kind).withColumn("kind", F.lit(kind)) for kind in LIST_FIELDS
        ]
        links = reduce(lambda acc, df: acc.union(df), link_tables)
        return (
            self.articles()
            .join(links, "pmid", "left")
            .select(
                "pmid",
                F.coalesce("kind", F.lit("none")).alias("kind"),
                null_to_empty("item").alias("item"),
                F.zeroifnull("position").alias("position"),
                doi_key().alias("doi"),
                *[null_to_empty(name).alias(name) for name in ("year", "journal_issn")],
            )
        )
