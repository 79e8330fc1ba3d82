"""File manifest operations: select source files and find processed, stale or missing ones.

A *stem* is the part of a file name before the first dot. Its *source* is the ``.xml`` or
``.xml.gz`` file whose name sorts first, so an uncompressed file takes precedence over its archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemill.functions.text import empty_to_null
from citemill.operators.sequence import with_neighbours
from citemill.sources.archives import GZIP_SUFFIX

OUTPUT_SUFFIX = ".parquet"
CHECKSUM_SUFFIX = ".md5"

# Numbers with more digits may overflow a BIGINT.
_MAX_NUMBER_DIGITS = 18


def file_stem() -> Column:
    """Return the stem of ``file_name``, aliased as ``source_file``."""
    return F.substring_index("file_name", ".", 1).alias("source_file")


def strip_suffix(suffix: str) -> Column:
    """Remove ``suffix`` from ``file_name``, which must end with it."""
    return F.left("file_name", F.length("file_name") - len(suffix))


def is_xml_file() -> Column:
    """Check whether ``file_name`` has a plain or gzipped XML extension."""
    return F.col("file_name").endswith(".xml") | F.col("file_name").endswith(
        ".xml" + GZIP_SUFFIX
    )


def is_output_file() -> Column:
    """Check whether ``file_name`` exactly matches the expected output name for its stem."""
    return F.col("file_name") == F.concat(file_stem(), F.lit(OUTPUT_SUFFIX))


def choose_sources(listing: DataFrame) -> DataFrame:
    """Select the source file for each stem in a directory listing and count its candidates."""
    preferred_file = F.min(F.struct("file_name", "size_bytes", "modified_at")).alias(
        "chosen"
    )
    return (
        listing.filter(is_xml_file())
        .groupBy(file_stem())
        .agg(preferred_file, F.count("*").alias("n_candidates"))
        .select(
            "source_file",
            "chosen.file_name",
            "n_candidates",
            F.col("chosen.file_name").endswith(GZIP_SUFFIX).alias("compressed"),
            "chosen.size_bytes",
            "chosen.modified_at",
        )
    )


def get_distinct_stems(listing: DataFrame) -> DataFrame:
    """Return the distinct stems in a listing, regardless of file extension or size."""
    return listing.select(file_stem()).distinct()


def find_pending_sources(sources: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the sources whose ``source_file`` stem is not in ``processed``."""
    return sources.join(processed, "source_file", "left_anti")


def reconcile_sources(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Reconcile input and output counts by stem, so orphaned outputs never mask pending inputs."""
    true, false = F.lit(True), F.lit(False)
    columns = ("source_file", "is_input", "is_done", "is_output")
    entries = (
        inputs.filter(is_xml_file())
        .select(file_stem(), true, false, false)
        .toDF(*columns)
        .union(
            outputs.select(
                file_stem(), false, true, F.col("file_name").endswith(OUTPUT_SUFFIX)
            )
        )
    )
    stems = entries.groupBy("source_file").agg(
        *[F.max(name).alias(name) for name in columns[1:]]
    )
    is_input, is_done, is_output = map(F.col, columns[1:])
    return stems.agg(
        F.count_if(is_input).alias("n_inputs"),
        F.count_if(is_input & is_done).alias("n_done"),
        F.count_if(is_input & ~is_done).alias("n_pending"),
        F.count_if(is_output & ~is_input).alias("n_other_outputs"),
    )


def find_stale_sources(sources: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return started sources whose output is unfinished, empty or outdated, with the reason."""
    output_metadata = F.max(
        F.when(is_output_file(), F.struct("size_bytes", "modified_at"))
    )
    started = outputs.groupBy(file_stem()).agg(output_metadata.alias("output"))
    reason = (
        F.when(F.col("output").isNull(), "unfinished")
        .when(F.col("output.size_bytes") <= 0, "empty")
        .when(F.col("output.modified_at") < F.col("modified_at"), "outdated")
    )
    classified = sources.join(started, "source_file").select(
        *sources.columns, reason.alias("reason")
    )
    return classified.filter(F.col("reason").isNotNull())


def verify_checksums(files: DataFrame, md5: Column | None = None) -> DataFrame:
    """Verify the MD5 of each XML file's ``content`` against its checksum file.

    Content is read once and hashed map-side; only names and digests are shuffled. If a precomputed
    ``md5`` is given for the XML files, only the checksum files need ``content``.
    """
    is_checksum = F.col("file_name").endswith(CHECKSUM_SUFFIX)
    data_file = F.when(is_checksum, strip_suffix(CHECKSUM_SUFFIX)).otherwise(
        F.col("file_name")
    )
    expected_md5 = F.regexp_extract(
        F.decode("content", "ISO-8859-1"), "[0-9A-Fa-f]{32}", 0
    )
    digests = files.select(
        data_file.alias("file_name"),
        F.when(is_xml_file(), F.md5("content") if md5 is None else md5).alias(
            "actual_md5"
        ),
        F.when(is_checksum, F.lower(expected_md5)).alias("expected_md5"),
    )
    per_file = digests.groupBy("file_name").agg(
        *[
            empty_to_null(F.max(name)).alias(name)
            for name in ("actual_md5", "expected_md5")
        ]
    )
    status = (
        F.when(F.col("expected_md5").isNull(), "unchecked")
        .when(F.col("expected_md5") == F.col("actual_md5"), "ok")
        .otherwise("mismatch")
    )
    return per_file.filter(F.col("actual_md5").isNotNull()).withColumn("status", status)


def find_sequence_gaps(stems: DataFrame) -> DataFrame:
    """Find the missing sequence number ranges in each series of ``source_file`` stems."""
    digits = F.regexp_extract("source_file", r"[0-9]*\z", 0)
    sequence_numbers = (
        stems.select("source_file")
        .distinct()
        .filter(F.length(digits).between(1, _MAX_NUMBER_DIGITS))
        .select(
            F.left("source_file", F.length("source_file") - F.length(digits)).alias(
                "series"
            ),
            digits.try_cast("bigint").alias("number"),
        )
        .distinct()
    )
    with_next = with_neighbours(
        sequence_numbers, "series", ["number"], following=F.col("number")
    )
    n_missing = F.col("following") - F.col("number") - 1
    return with_next.filter(n_missing > 0).select(
        "series",
        (F.col("number") + 1).alias("first_missing"),
        (F.col("following") - 1).alias("last_missing"),
        n_missing.alias("n_missing"),
    )
