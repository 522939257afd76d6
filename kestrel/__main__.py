"""Command-line entry: ``python -m kestrel word-count --input IN --output OUT``.

Runs the batch word count over every file of a folder (any format, read as
lines) and writes ``(word, n)`` as Parquet. Pass Spark settings, such as the
master and ``spark.checkpoint.dir``, through ``spark-submit`` or ``--conf``.
"""

from __future__ import annotations

import argparse

from kestrel.plans.words import word_count_job
from kestrel.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen job in a new session."""
    parser = argparse.ArgumentParser(prog="kestrel")
    sub = parser.add_subparsers(dest="command", required=True)
    wc = sub.add_parser("word-count", help="count the words of every file under a folder")
    wc.add_argument("--input", required=True)
    wc.add_argument("--output", required=True)
    wc.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session("kestrel-word-count", conf=conf)
    try:
        word_count_job(spark, args.input, args.output)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
