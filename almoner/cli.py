"""Command-line interface for listing and running queries and querying a table store with SQL."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from almoner.catalog import TOPICS, get_all_queries, get_topic_queries
from almoner.session import build_session
from almoner.sources.store import TableStore


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("".join(_format_query_list()), end="")
    elif args.command == "run":
        _write_or_show(_run_query(parser, args), args)
    elif args.command == "sql":
        _write_or_show(_open_store(parser, args).sql(args.statement), args)
    elif args.command == "obsolete":
        for path in _open_store(parser, args).obsolete_folders():
            print(path)
    else:
        _publish(parser, _open_store(parser, args), args.database)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument("--output", help="a new folder to write the result to")
    output_parser.add_argument(
        "--format", default="parquet", help="its format (default: parquet)"
    )
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show (default: 50)"
    )

    parser = argparse.ArgumentParser(
        prog="almoner", description="Donor and prospect analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    run = commands.add_parser("run", parents=[output_parser], help="run a query or job")
    run.add_argument("query", help="its name, as 'list' shows it")
    run.add_argument(
        "--data", required=True, help="the folder with one <table>.parquet per source"
    )
    run.add_argument("--store", help="where a job keeps its tables from run to run")
    run.add_argument(
        "--every", help="keep a streaming job running, at an interval like '1 minute'"
    )

    sql = commands.add_parser(
        "sql", parents=[output_parser], help="run SQL over a store's tables"
    )
    sql.add_argument("statement")
    sql.add_argument("--store", required=True, help="the store, as a job filled it")

    publish = commands.add_parser(
        "publish", help="name a store's tables in the metastore"
    )
    publish.add_argument("database", help="the database to create the views in")
    publish.add_argument("--store", required=True, help="the store, as a job filled it")

    obsolete = commands.add_parser(
        "obsolete", help="list a store's folders that no table uses"
    )
    obsolete.add_argument(
        "--store", required=True, help="the store, as a job filled it"
    )
    return parser


def _format_query_list() -> Iterator[str]:
    for topic in TOPICS:
        yield f"{topic}\n"
        for name, query in get_topic_queries(topic).items():
            yield f"  {name:<31}{inspect.getdoc(query).splitlines()[0]}\n"


def _run_query(parser: argparse.ArgumentParser, args: argparse.Namespace) -> DataFrame:
    query = get_all_queries().get(args.query)
    if query is None:
        parser.error(f"there is no query {args.query!r}; see 'almoner list'")
    query_kwargs = {}
    for parameter, option in (("store_dir", "store"), ("every", "every")):
        if value := getattr(args, option):
            if parameter not in inspect.signature(query).parameters:
                parser.error(f"{args.query} takes no --{option}")
            query_kwargs[parameter] = value
    return query(build_session(), args.data, **query_kwargs)


def _open_store(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> TableStore:
    store = TableStore(build_session(), args.store)
    if not store.tables():
        parser.error(f"there are no tables in {args.store}")
    return store


def _publish(parser: argparse.ArgumentParser, store: TableStore, database: str) -> None:
    conf = store.spark.conf
    in_memory = conf.get("spark.sql.catalogImplementation") == "in-memory"
    if in_memory and not conf.get("spark.sql.catalog.spark_catalog", None):
        parser.error(
            "views would end with this session; set spark.sql.catalogImplementation=hive"
        )
    print("\n".join(store.publish(database)))


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        df.show(args.rows, truncate=False)
