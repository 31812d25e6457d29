"""Command line for the whole jobs, for ``python -m tidepool`` or ``spark-submit``.

Package the library once (``python -m zipfile -c tidepool.zip tidepool``) and submit, e.g.::

    spark-submit --master spark://host:7077 --py-files tidepool.zip tidepool/__main__.py \\
        words --text hdfs:///data/words.txt --out hdfs:///out/words

The session comes from ``spark-submit`` (master, memory, shared ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidepool", description="Run one of the tidepool jobs.")
    jobs = parser.add_subparsers(dest="job", required=True)

    catalog = jobs.add_parser("catalog", help="series catalogue: profile and write the three answers")
    source = catalog.add_mutually_exclusive_group(required=True)
    source.add_argument("--json", help="folder or file of whole-file JSON documents")
    source.add_argument("--tables", help="folder holding tv_series.parquet")
    catalog.add_argument("--out", required=True)

    sales = jobs.add_parser("sales", help="pizza sales: the three answers as Parquet")
    source = sales.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help="folder holding order_details, pizza_orders, pizzas, pizza_types CSV")
    source.add_argument("--tables", help="folder holding the four Parquet tables")
    sales.add_argument("--encoding", default="iso-8859-1")
    sales.add_argument("--dataset-layout", action="store_true", help="CSV files named as in the published dataset")
    sales.add_argument("--out", required=True)

    words = jobs.add_parser("words", help="words: pattern counts and the rewrite of words ending in s")
    source = words.add_mutually_exclusive_group(required=True)
    source.add_argument("--text", help="plain text file(s)")
    source.add_argument("--tables", help="folder holding word_lines.parquet")
    words.add_argument("--out", required=True)

    cohort = jobs.add_parser("cohort", help="patient cohorts: the three answers")
    source = cohort.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help="header CSV of patient records")
    source.add_argument("--tables", help="folder holding patients.parquet")

    producer = jobs.add_parser("feed-producer", help="publish the newest posts of a community")
    producer.add_argument("--tables", required=True, help="folder holding posts.parquet")
    producer.add_argument("--community", default="programming")
    producer.add_argument("--n", type=int, default=10)
    producer.add_argument("--topic", default="post-feed")
    producer.add_argument("--servers", help="Kafka bootstrap servers; a topic folder otherwise")
    producer.add_argument("--topic-folder")

    consumer = jobs.add_parser("feed-consumer", help="consume the topic and print a line per message")
    consumer.add_argument("--topic", default="post-feed")
    consumer.add_argument("--servers")
    consumer.add_argument("--topic-folder")
    consumer.add_argument("--out", required=True)
    consumer.add_argument("--checkpoint", required=True)
    consumer.add_argument("--continuous", action="store_true", help="keep running instead of draining")

    ingest = jobs.add_parser("flights-ingest", help="land the flight event stream as partitioned Parquet")
    ingest.add_argument("--tables", required=True, help="folder holding flight_events.parquet files")
    ingest.add_argument("--out", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--continuous", action="store_true")

    live = jobs.add_parser("flights-live", help="keep the six flight results up to date and print new and changed rows")
    live.add_argument("--tables", required=True, help="folder holding flight_events.parquet files and airports.parquet")
    live.add_argument("--out", required=True, help="folder of the results; the same one resumes the stream")
    live.add_argument("--continuous", action="store_true")
    return parser


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    from tidepool.plans import catalog, cohort, feed, flights, flights_live, sales, words
    from tidepool.sources import topics

    if args.job == "catalog":
        result = (
            catalog.batch_job_from_json(spark, args.json, args.out)
            if args.json
            else catalog.batch_job_from_tables(spark, args.tables, args.out)
        )
    elif args.job == "sales":
        files = sales.DATASET_FILES if args.dataset_layout else None
        result = (
            sales.batch_job_from_csv(spark, args.csv, args.out, args.encoding, files)
            if args.csv
            else sales.batch_job(spark, sales.read_sales_as_text(spark, args.tables), args.out)
        )
    elif args.job == "words":
        result = (
            words.cluster_job_from_text(spark, args.text, args.out)
            if args.text
            else words.cluster_job_from_tables(spark, args.tables, args.out)
        )
    elif args.job == "cohort":
        result = cohort.cohort_job_from_csv(spark, args.csv) if args.csv else cohort.cohort_job_from_tables(spark, args.tables)
    elif args.job == "feed-producer":
        topic = topics.Topic(name=args.topic, servers=args.servers, folder=args.topic_folder)
        result = feed.publish_latest(feed.read_posts(spark, args.tables), topic, args.community, args.n)
    elif args.job == "feed-consumer":
        topic = topics.Topic(name=args.topic, servers=args.servers, folder=args.topic_folder)
        result = feed.consume(spark, topic, args.out, args.checkpoint, available_now=not args.continuous, show=True)
        if args.continuous:
            spark.streams.awaitAnyTermination()
    elif args.job == "flights-live":
        events, airports = flights.event_stream(spark, args.tables), flights.read_airports(spark, args.tables)
        query = flights_live.keep_up_to_date(events, airports, args.out, available_now=not args.continuous, show=True)
        if args.continuous:
            query.awaitTermination()
        result = flights_live.row_counts(spark, args.out)
    else:
        query = flights.ingest(
            flights.event_stream(spark, args.tables), args.out, args.checkpoint, available_now=not args.continuous
        )
        if args.continuous:
            query.awaitTermination()
        result = spark.read.parquet(args.out)
    result.show(truncate=False)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"tidepool-{args.job}").getOrCreate()
    try:
        run(args, spark)
    finally:
        spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
