"""The command line. Arguments are checked before a session is started."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from citemill.operators.completeness import RuleOrder, claims, legacy_candidates
from citemill.operators.formats import from_legacy
from citemill.operators.manifest import (
    CHECKSUM_SUFFIX,
    get_distinct_stems,
    verify_checksums,
)
from citemill.plans.convert import migrate_legacy
from citemill.plans.ingest import ingest, save_failures
from citemill.plans.load import EarlierLoad, load_full_records, run_load
from citemill.plans.mirror import Mirror
from citemill.plans.normalize import RelatedTables
from citemill.plans.publish import Sink, drop_withdrawn, publish_claims
from citemill.plans.unpack import unpack_archives
from citemill.queries.catalog import get_all_queries
from citemill.session import build_session
from citemill.sinks.database import DEFAULT_CONNECTIONS, Database, DatabaseSink
from citemill.sinks.parquet import DEFAULT_FILES, FolderSink
from citemill.sinks.staging import Staging
from citemill.sources.folder import Folder, list_folder
from citemill.sources.snapshot import digest_folder
from citemill.sources.staged import read_legacy, read_revisions, read_staged
from citemill.streaming.arrivals import follow_folder
from citemill.workspace import pin

# An argument would show the password to everyone who can list processes.
PASSWORD_ENV_VAR = "CITEMILL_DB_PASSWORD"

# The exit status of a job that has done all it could, but had to leave broken files behind.
EXIT_CORRUPT_FILES = 3

_PATH_ARG_HELP = {
    "source": "folder of .xml and .xml.gz files",
    "target": "folder for the unpacked files",
    "staging": "staging area; created if it is missing",
    "staged": "staging area, or folder of staged Parquet files",
    "earlier": "STEM.parquet files of an earlier load, to publish too instead of converting again",
    "mirror": "folder of the mirror and its state; created if it is missing",
    "checkpoint": "folder in which the stream keeps its progress",
    "failures": "Parquet table to add the names of all damaged files to",
    "tables": "folder of Parquet tables",
}


def _load(spark: SparkSession, args: Namespace) -> int:
    """Stage the unfinished sources, then publish the completeness table."""
    earlier = None
    if args.earlier:
        read = read_legacy if args.legacy else read_staged
        rows = read(spark, args.earlier)
        stems = get_distinct_stems(list_folder(spark, args.earlier))
        earlier = EarlierLoad(from_legacy(rows) if args.legacy else rows, stems)
    staging = Staging(spark, args.staging)
    report = run_load(
        args.source, staging, args.sink, args.order, earlier, args.deletions
    )
    return _report_corrupt_files(report.sources.broken(), args)


def _ingest(spark: SparkSession, args: Namespace) -> int:
    """Stage the unfinished sources."""
    report = ingest(args.source, Staging(spark, args.staging), refresh=args.refresh)
    return _report_corrupt_files(report.broken(), args)


def _publish(spark: SparkSession, args: Namespace) -> int:
    """Publish the completeness table from staged rows."""
    staging = Staging(spark, args.staged)
    if args.legacy:
        rows = legacy_candidates(read_legacy(spark, args.staged))
    else:
        rows = (
            staging.claims()
            if staging.exists()
            else claims(read_staged(spark, args.staged))
        )
    if args.source:
        rows = drop_withdrawn(rows, args.source)
    publish_claims(rows, args.sink, args.order)
    return 0


def _mirror(spark: SparkSession, args: Namespace) -> int:
    """Update a table of each article's full record from revisions and deletion lists."""
    base = _load_revisions(spark, args.staged) if args.staged else None
    return _report_corrupt_files(
        Mirror(spark, args.mirror).update(args.source, base).sources.broken(), args
    )


def _normalize(spark: SparkSession, args: Namespace) -> int:
    """Store the latest staged revisions as an article table and three link tables."""
    RelatedTables(spark, args.output).replace(_load_revisions(spark, args.staged))
    return 0


def _export(spark: SparkSession, args: Namespace) -> int:
    """Append the full records of all sources to a database table."""
    return _report_corrupt_files(
        load_full_records(spark, args.source, args.sink).broken(), args
    )


def _unpack(spark: SparkSession, args: Namespace) -> int:
    """Unpack the archives that have no output yet."""
    results = unpack_archives(spark, args.source, args.target)
    return _report_corrupt_files(results.filter("status = 'broken'"), args)


def _verify(spark: SparkSession, args: Namespace) -> int:
    """Check the downloaded files against their checksum files."""
    files = digest_folder(spark, args.source, CHECKSUM_SUFFIX)
    results = verify_checksums(files, files["md5"])
    return _report_corrupt_files(
        pin(results.filter("status = 'mismatch'"), "mismatches"), args
    )


def _migrate(spark: SparkSession, args: Namespace) -> int:
    """Rewrite staged files of the all-text format into a staging area."""
    migrate_legacy(read_legacy(spark, args.staged), Staging(spark, args.staging))
    return 0


def _watch(spark: SparkSession, args: Namespace) -> int:
    """Stage sources as they arrive."""
    follow_folder(
        args.source, Staging(spark, args.staging), args.checkpoint, args.every
    )
    return 0


def _query(spark: SparkSession, args: Namespace) -> int:
    """Run a ready-made query, and store or preview its result."""
    result = get_all_queries()[args.name](spark, args.tables)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show()
    return 0


def _load_revisions(spark: SparkSession, path: str) -> DataFrame:
    staging = Staging(spark, path)
    return staging.citations() if staging.exists() else read_revisions(spark, path)


def _report_corrupt_files(damaged: DataFrame, args: Namespace) -> int:
    """Name every damaged file, and return the exit status."""
    save_failures(damaged, args.failures)
    status = 0
    for (name,) in damaged.select("file_name").toLocalIterator():
        print(f"damaged: {name}")
        status = EXIT_CORRUPT_FILES
    return status


def _add_database_args(command: ArgumentParser) -> None:
    group = command.add_argument_group(
        "database", f"The password comes from {PASSWORD_ENV_VAR}."
    )
    group.add_argument("--url", help="JDBC URL")
    group.add_argument("--table", help="TABLE or SCHEMA.TABLE")
    group.add_argument("--user")
    group.add_argument(
        "--option", nargs=2, action="append", default=[], help="JDBC name and value"
    )
    group.add_argument(
        "--connections", type=int, default=DEFAULT_CONNECTIONS, help="at most"
    )


def _add_publish_args(command: ArgumentParser) -> None:
    orders = [order.value for order in RuleOrder]
    command.add_argument(
        "--order", choices=orders, default=orders[0], help="first rule to apply"
    )
    command.add_argument(
        "--output", help="Parquet folder to overwrite, instead of a database"
    )
    command.add_argument(
        "--files", type=int, default=DEFAULT_FILES, help="at most; 0 for no limit"
    )
    _add_database_args(command)


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(
        prog="citemill", description="Load and curate citation XML on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Callable, *folders: str) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in folders:
            command.add_argument(f"--{name}", required=True, help=_PATH_ARG_HELP[name])
        return command

    def add_checked(run: Callable, *folders: str) -> ArgumentParser:
        command = add(run, *folders)
        command.add_argument("--failures", help=_PATH_ARG_HELP["failures"])
        return command

    command = add_checked(_load, "source", "staging")
    command.add_argument(
        "--deletions", action="store_true", help="apply the deletion lists"
    )
    command.add_argument("--earlier", help=_PATH_ARG_HELP["earlier"])
    command.add_argument(
        "--legacy", action="store_true", help="these are in the all-text format"
    )
    _add_publish_args(command)

    command = add_checked(_ingest, "source", "staging")
    command.add_argument(
        "--refresh", action="store_true", help="also convert changed sources"
    )

    command = add(_publish, "staged")
    command.add_argument(
        "--legacy", action="store_true", help="read the all-text format"
    )
    command.add_argument(
        "--deletions", dest="source", help="apply this folder's deletion lists"
    )
    _add_publish_args(command)

    command = add_checked(_mirror, "source", "mirror")
    command.add_argument(
        "--base", dest="staged", help="staged rows that precede all deliveries"
    )

    command = add(_normalize, "staged")
    command.add_argument(
        "--output", required=True, help="folder of the four tables to replace"
    )

    _add_database_args(add_checked(_export, "source"))
    add_checked(_unpack, "source", "target")
    add_checked(_verify, "source")
    add(_migrate, "staged", "staging")

    command = add(_watch, "source", "staging", "checkpoint")
    command.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )

    command, queries = add(_query, "tables"), get_all_queries()
    command.add_argument("name", choices=queries, metavar="NAME")
    command.add_argument("--save-to", help="new Parquet folder for the result")
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    return parser


def _build_sink(args: Namespace) -> Sink:
    if getattr(args, "output", None) is None:
        password = os.environ.get(PASSWORD_ENV_VAR)
        database = Database(args.url, args.user, password, dict(args.option))
        return DatabaseSink(database, args.table, args.connections)
    if args.url or args.table:
        raise ValueError("give either --output or a database, not both")
    return FolderSink(args.output, args.files or None)


def _find_output_conflicts(spark: SparkSession, args: Namespace) -> list[str]:
    """The other folders of the command that overwriting its ``--output`` would damage."""
    if not getattr(args, "output", None):
        return []
    output = Folder.at(spark, args.output)
    given = filter(None, (getattr(args, name, None) for name in _PATH_ARG_HELP))
    return [path for path in given if output.overlaps(Folder.at(spark, path))]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "table" in args:
        try:
            args.sink = _build_sink(args)
        except ValueError as error:
            parser.error(f"cannot write the result: {error}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("citemill").setLevel(logging.INFO)
    spark = build_session()
    if damaged := _find_output_conflicts(spark, args):
        parser.error(f"--output overlaps {', '.join(damaged)}")
    return args.run(spark, args)
