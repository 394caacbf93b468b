"""Command line for the tickflow jobs.

- ``list`` prints every job.
- ``run JOB --data DIR [--out PATH]`` executes one named job over a data
  location and shows the first rows or writes the result as Parquet.
  ``--set NAME=VALUE`` gives one of its parameters, such as ``market`` or ``cutoff``.
- ``compact --table PATH`` merges the small files of a stats table that a stream wrote.
- ``sql STATEMENT --data DIR`` runs one statement over the registered views.
- ``land --data DIR --out PATH`` parses the topic once into trades partitioned
  by trade date, for reports to read instead of the raw messages.
- ``wordcount --input URI --out PATH`` counts the words of text files and
  writes sorted ``word<TAB>count`` lines, replacing earlier output.
- ``stream JOB --sink PATH --checkpoint PATH`` starts a streaming job against a
  Kafka topic (``--brokers``/``--topic``) or a folder of record files
  (``--folder``) and runs until stopped (or, with ``--once``, until caught up).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tickflow.operators.words import counts_as_lines, word_counts
from tickflow.plans import feed, models, stats, streams, text
from tickflow.plans.common import trades
from tickflow.plans.sql import run_sql
from tickflow.sources.text import read_text_files, write_lines
from tickflow.sources.topic import PublishTarget, TopicSource, read_stream
from tickflow.sources.trades_store import land_trades
from tickflow.streaming import jobs as stream_jobs
from tickflow.tables import read_table

STREAM_JOBS = {
    "stream_batch_averages": stream_jobs.stream_batch_averages,
    "trade_landing_stream": stream_jobs.trade_landing_stream,
    "running_symbol_averages_stream": stream_jobs.running_symbol_averages_stream,
    "ohlc_bars_stream_upsert": stream_jobs.ohlc_bars_stream_upsert,
    "tumbling_averages_stream": stream_jobs.tumbling_averages_stream,
    "stream_distinct_messages": stream_jobs.stream_distinct_messages,
    "message_stream": stream_jobs.message_stream,
    "quarantine_stream": stream_jobs.quarantine_stream,
    "restated_averages_stream": stream_jobs.restated_averages_stream,
}

#: Jobs that also take the watchlist.
WATCHING = {"price_alert_stream": stream_jobs.price_alert_stream, "watched_trade_stream": stream_jobs.watched_trade_stream}


def _forward(records, sink, checkpoint, trigger=None):
    """Forward records to ``sink``: a folder, or ``kafka://brokers/topic`` for a topic."""
    if sink.startswith("kafka://"):
        brokers, _, topic = sink[len("kafka://"):].partition("/")
        target = PublishTarget(kind="kafka", brokers=brokers, topic=topic)
    else:
        target = PublishTarget(kind="folder", path=sink)
    return stream_jobs.forward_messages(records, target, checkpoint, trigger)


STREAM_JOBS["forward_messages"] = _forward

HELPERS = {"prepare", "records", "trades", "table", "visible", "lines", "topic_replay", "word_count_files", "strict_bars", "stored_bars", "backfill_table", "migrate_keys", "moved_keys", "publish_repaired", "refresh_market_report"}


def jobs() -> dict:
    """Every named job of the plans modules, by name."""
    found = {}
    for module in (feed, stats, text, streams, models):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in HELPERS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen command."""
    parser = argparse.ArgumentParser(prog="tickflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print every job with what it returns")
    run = sub.add_parser("run", help="run one job over a data location")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, as text or a number")
    compact = sub.add_parser("compact", help="merge the small files of a streamed stats table")
    compact.add_argument("--table", required=True)
    sql = sub.add_parser("sql", help="run one SQL statement over the registered views")
    sql.add_argument("statement")
    sql.add_argument("--data", required=True)
    sql.add_argument("--show", type=int, default=20)
    sql.add_argument("--landed", help="landed trades folder to read instead of parsing the topic")
    land = sub.add_parser("land", help="parse the topic once into trades by trade date")
    land.add_argument("--data", required=True)
    land.add_argument("--out", required=True)
    wc = sub.add_parser("wordcount", help="count the words of text files")
    wc.add_argument("--input", required=True)
    wc.add_argument("--out", required=True)
    wc.add_argument("--single-file", action="store_true")
    live = sub.add_parser("stream", help="start a streaming job")
    live.add_argument("job", choices=sorted([*STREAM_JOBS, *WATCHING]))
    live.add_argument("--sink", required=True)
    live.add_argument("--checkpoint", required=True)
    live.add_argument("--brokers")
    live.add_argument("--topic")
    live.add_argument("--start", default="latest")
    live.add_argument("--folder")
    live.add_argument("--glob", default="*.parquet")
    live.add_argument("--min-partitions", type=int)
    live.add_argument("--trigger", default="10 seconds")
    live.add_argument("--once", action="store_true", help="process what is available, then stop")
    live.add_argument("--watchlist", help="data location holding the watchlist table (jobs on watched symbols)")
    args = parser.parse_args(argv)
    if args.command == "run" and args.job not in jobs():
        parser.error(f"unknown job {args.job!r}; see 'list'")
    given = {}
    if args.command == "run":
        known = inspect.signature(jobs()[args.job]).parameters
        for name, found, value in (text.partition("=") for text in args.set):
            if not found or name not in list(known)[2:]:
                parser.error(f"{args.job} has no parameter {name!r}")
            given[name] = type(known[name].default)(value)
    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    spark = SparkSession.builder.appName("tickflow").getOrCreate()
    if args.command == "land":
        land_trades(trades(spark, args.data), args.out)
        return
    if args.command == "wordcount":
        counts = word_counts(read_text_files(spark, args.input))
        write_lines(counts_as_lines(counts, single_file=args.single_file), args.out)
        return
    if args.command == "stream":
        if args.brokers:
            source = TopicSource(
                kind="kafka", brokers=args.brokers, topic=args.topic, start=args.start, min_partitions=args.min_partitions
            )
        else:
            source = TopicSource(kind="files", folder=args.folder, glob=args.glob, min_partitions=args.min_partitions)
        trigger = {"availableNow": True} if args.once else {"processingTime": args.trigger}
        if args.job in WATCHING:
            if not args.watchlist:
                parser.error(f"{args.job} needs --watchlist")
            watchlist = read_table(spark, args.watchlist, "watchlist")
            query = WATCHING[args.job](read_stream(spark, source), watchlist, args.sink, args.checkpoint, trigger=trigger)
        else:
            query = STREAM_JOBS[args.job](read_stream(spark, source), args.sink, args.checkpoint, trigger=trigger)
        query.awaitTermination()
        return
    if args.command == "sql":
        run_sql(spark, args.data, args.statement, landed=args.landed).show(args.show, truncate=False)
        return
    if args.command == "compact":
        stream_jobs.compact_streamed_stats(spark, args.table)
        return
    result = jobs()[args.job](spark, args.data, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
