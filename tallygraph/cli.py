"""Command-line interface with one subcommand per job. Run `python -m tallygraph --help` for the list."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallygraph import plans
from tallygraph.graph import history
from tallygraph.graph.model import Graph
from tallygraph.jobs import census
from tallygraph.jobs import pages as pages_job
from tallygraph.learning.boosting import Boosting
from tallygraph.learning.elastic_net import Penalty
from tallygraph.session import build_session
from tallygraph.sources.lines import read_lines
from tallygraph.sources.topics import Topic, parse_client_settings, open_topic
from tallygraph.storage import join_path, scratch_scope, write_table
from tallygraph.streaming import live
from tallygraph.streaming.batches import BATCH_SIZE
from tallygraph.streaming.groups import ConsumerGroup
from tallygraph.streaming.ingest import land_census
from tallygraph.streaming.runner import Schedule
from tallygraph.streaming.training_rounds import train_in_rounds
from tallygraph.versions import VersionedFolder

MAX_DISPLAY_ROWS = 20

# Options for all commands. Each command accepts the options that match its function's parameter names.
OPTIONS = {
    "input": {
        "required": True,
        "help": "census CSV files: a file, a folder or a pattern",
    },
    "records": {"required": True, "help": "the stored census table (Parquet)"},
    "topic": {
        "required": True,
        "help": "kafka://servers/name, or a folder of message envelopes",
    },
    "output": {"required": True, "help": "the folder that the results are written to"},
    "store": {"required": True, "help": "the folder of the stored graph"},
    "page_files": {"help": "tab-separated page files to load into the store first"},
    "link_files": {"help": "comma-separated link files to load into the store first"},
    "name": {
        "required": True,
        "choices": sorted(plans.named_queries()),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "data": {
        "required": True,
        "help": "a folder with one <table>.parquet for each table",
    },
    "majority": {
        "help": "the income that counts as class 0 (the commonest of the first full batch)"
    },
    "pages": {"required": True, "help": "tab-separated page files"},
    "links": {"required": True, "help": "comma-separated link files"},
    "n_vertices": {
        "required": True,
        "type": int,
        "help": "the ids below this number are pages, linked or not",
    },
    "metrics": {
        "required": True,
        "help": "the CSV file, or folder of CSV files, with the graph metrics",
    },
    "model": {"required": True, "help": "the folder of the saved model"},
    "quoted": {"action": "store_true", "help": "messages are CSV records with quoting"},
    "per_trigger": {
        "type": int,
        "help": "the most files of a folder, or messages of Kafka, in one micro-batch",
    },
    "client": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a setting of the topic's client",
    },
    "client_file": {
        "type": Path,
        "help": "a local file of such settings, which keeps a login off the command line",
    },
    "group": {"required": True, "help": "the name of the consumer group"},
    "message_limit": {
        "required": True,
        "type": int,
        "help": "messages in a training round",
    },
    "max_rounds": {"type": int, "help": "stop after this many training rounds"},
    "since": {
        "required": True,
        "type": int,
        "help": "the version of the store to compare the newest with",
    },
    "folder": {
        "required": True,
        "help": "the folder of a graph store, a dictionary or a classifier",
    },
    "version": {
        "required": True,
        "type": int,
        "help": "the version to put in force again",
    },
    "batch_size": {
        "type": int,
        "default": BATCH_SIZE,
        "help": "messages in a batch (%(default)s)",
    },
    "models": {
        "type": int,
        "default": 6,
        "help": "how many of the first batches get a model (%(default)s)",
    },
    "trees": {
        "type": int,
        "default": Boosting.trees,
        "help": "boosted trees in a model (%(default)s)",
    },
    "depth": {
        "type": int,
        "default": Boosting.depth,
        "help": "levels of a tree (%(default)s)",
    },
    "penalty": {
        "type": float,
        "default": Penalty.strength,
        "help": "strength of the penalty (%(default)s)",
    },
    "l1_share": {
        "type": float,
        "default": Penalty.l1_share,
        "help": "its L1 share (%(default)s)",
    },
    "every": {
        "help": "keep running, with a micro-batch at this interval, such as '30 seconds'"
    },
}
# Commands with a `topic` parameter also accept these options and receive an opened `Topic`.
TOPIC_OPTIONS = ("per_trigger", "client", "client_file")


def train_income(
    spark: SparkSession, input: str, output: str, trees: int, depth: int
) -> DataFrame:
    """Train the income classifier on census files and report its metrics on held-out records."""
    return census.train_income_classifier(
        read_lines(spark, input), output, Boosting(trees, depth)
    )


def merge_census(
    spark: SparkSession, records: str, input: str, output: str
) -> DataFrame:
    """Merge incoming census files into the stored table and write the new version."""
    merged = census.merge_deliveries(
        spark.read.parquet(records), read_lines(spark, input), output
    )
    return merged.groupBy("action").count()


def promote_income(
    spark: SparkSession,
    records: str,
    input: str,
    model: str,
    output: str,
    trees: int,
    depth: int,
):
    """Retrain with incoming census files and promote the new model if it outperforms the current one."""
    stored = spark.read.parquet(records)
    lines = read_lines(spark, input)
    return census.promote_income_model(
        stored, lines, model, output, Boosting(trees, depth)
    )


def check_drift(
    spark: SparkSession, records: str, input: str, model: str, output: str
) -> DataFrame:
    """Measure drift between census files and the stored table for each feature of the current model."""
    drift = census.check_delivery_drift(
        spark.read.parquet(records), read_lines(spark, input), model, output
    )
    return drift.orderBy("stability_index", ascending=False)


def publish(spark: SparkSession, input: str, topic: Topic) -> None:
    """Publish each data line of the census files as a message."""
    print(
        f"Published {census.publish_lines(read_lines(spark, input), topic)} messages."
    )


def consume(
    spark: SparkSession, topic: Topic, group: str, output: str, every: str | None
) -> DataFrame:
    """Ingest a consumer group's unconsumed messages into that group's table."""
    return ConsumerGroup(spark, output, group).consume(topic, Schedule(every)).summary()


def ingest(
    spark: SparkSession, topic: Topic, output: str, quoted: bool, every: str | None
) -> DataFrame:
    """Ingest each message of the census topic into a typed table exactly once. Rerun to resume."""
    return (
        land_census(topic.stream(spark), output, Schedule(every), quoted)
        .messages.groupBy("status")
        .count()
    )


def prepare_live(
    spark: SparkSession, topic: Topic, output: str, batch_size: int, every: str | None
) -> DataFrame:
    """Write the features for each batch of the topic as soon as the batch is full."""
    return live.prepare_stream_batches(
        topic.stream(spark), output, batch_size, Schedule(every)
    )


def relay(spark: SparkSession, input: str, topic: Topic, output: str) -> DataFrame:
    """Send census files through a new topic into a clean table and check for data loss."""
    return census.relay_census(read_lines(spark, input), topic, output)


def train_batches(
    spark: SparkSession,
    topic: Topic,
    output: str,
    batch_size: int,
    models: int,
    trees: int,
    depth: int,
):
    """Train a classifier on each of the topic's first batches and evaluate them all on the last batch."""
    metrics = census.train_batch_models(
        topic.stream(spark), output, batch_size, models, Boosting(trees, depth)
    )
    return metrics.filter("role != 'unused'").orderBy("batch_id")


def train_rounds(
    spark: SparkSession,
    topic: Topic,
    output: str,
    message_limit: int,
    batch_size: int,
    max_rounds: int | None,
    trees: int,
    depth: int,
    every: str | None,
) -> DataFrame:
    """For each fixed-size round of messages, train a classifier per batch and evaluate it on the round's last batch."""
    params = Boosting(trees, depth)
    schedule = Schedule(every)
    metrics = train_in_rounds(
        topic.stream(spark),
        output,
        message_limit,
        batch_size,
        params,
        schedule,
        max_rounds,
    )
    return metrics.orderBy("round_no", "batch_no")


def score(
    spark: SparkSession,
    records: str,
    topic: Topic,
    output: str,
    trees: int,
    depth: int,
    every: str | None,
):
    """Score the topic with a classifier that is trained once on the stored table."""
    stored = spark.read.parquet(records)
    return census.score_topic(
        stored, topic.stream(spark), output, Boosting(trees, depth), Schedule(every)
    )


def score_live(
    spark: SparkSession,
    topic: Topic,
    output: str,
    majority: str | None,
    batch_size: int,
    every: str | None,
) -> DataFrame:
    """Score the topic with a classifier that is retrained after each full batch."""
    return live.retrain_and_score(
        topic.stream(spark), output, majority, batch_size, schedule=Schedule(every)
    )


def load_graph(
    spark: SparkSession, store: str, page_files: str | None, link_files: str | None
) -> DataFrame:
    """Load page and link files into a graph store that later runs can reuse."""
    return _load_graph(spark, store, page_files, link_files).vertices


def load_links(
    spark: SparkSession, links: str, n_vertices: int, store: str
) -> DataFrame:
    """Load a graph store from link files and a given vertex count, without page files."""
    return pages_job.load_link_graph(
        read_lines(spark, links), n_vertices, store
    ).vertices


def update_graph(spark: SparkSession, store: str, pages: str, links: str) -> DataFrame:
    """Merge an export into a graph store as a new version. Readers of the current version are unaffected."""
    return pages_job.update_graph(
        store, read_lines(spark, pages), read_lines(spark, links)
    ).vertices


def graph_changes(
    spark: SparkSession, store: str, since: int, output: str
) -> DataFrame:
    """Write the changes to each page and its links since an earlier version of the store."""
    changes = history.graph_changes(
        Graph.load(spark, store, since), Graph.load(spark, store)
    )
    return (
        write_table(
            pages_job.vertices_to_pages(changes), join_path(output, "graph_changes")
        )
        .groupBy("change")
        .count()
    )


def graph_metrics(
    spark: SparkSession,
    store: str,
    output: str,
    page_files: str | None,
    link_files: str | None,
):
    """Write every page's degrees, strongly connected component, betweenness and closeness as CSV."""
    return pages_job.export_graph_metrics(
        _load_graph(spark, store, page_files, link_files), output
    )


def predict_edits(
    spark: SparkSession,
    store: str,
    output: str,
    page_files: str | None,
    link_files: str | None,
    penalty: float,
    l1_share: float,
) -> DataFrame:
    """Compute the graph metrics, then fit and evaluate an elastic net that predicts edit counts."""
    return pages_job.predict_edits(
        _load_graph(spark, store, page_files, link_files),
        output,
        Penalty(penalty, l1_share),
    )


def refit_edits(
    spark: SparkSession,
    pages: str,
    metrics: str,
    output: str,
    penalty: float,
    l1_share: float,
):
    """Fit and evaluate the elastic net on page files and precomputed graph metrics."""
    return pages_job.predict_edits_from_metrics(
        read_lines(spark, pages), metrics, output, [Penalty(penalty, l1_share)]
    )


def positional_metrics(spark: SparkSession, store: str, output: str) -> None:
    """Write a store's graph metrics as CSV without an id column, sorted by ascending page id."""
    pages_job.export_positional_metrics(
        Graph.load(spark, store), join_path(output, "graph_metrics")
    )


def refit_by_position(
    spark: SparkSession,
    pages: str,
    metrics: str,
    output: str,
    penalty: float,
    l1_share: float,
):
    """Fit and evaluate the elastic net on page files and graph metrics without ids, joined by row position."""
    return pages_job.predict_edits_by_position(
        read_lines(spark, pages), metrics, output, Penalty(penalty, l1_share)
    )


def train_edits(
    spark: SparkSession, store: str, model: str, penalty: float, l1_share: float
) -> None:
    """Train an edit count model on the attributes and degrees of a stored graph and save it."""
    pages_job.train_edit_model(
        Graph.load(spark, store), model, Penalty(penalty, l1_share)
    )


def score_edits(
    spark: SparkSession, model: str, store: str, pages: str, links: str, output: str
) -> DataFrame:
    """Predict edit counts for an export with a saved model and flag pages missing from the store."""
    known_pages = pages_job.vertices_to_pages(Graph.load(spark, store).vertices)
    return pages_job.score_export(
        model, known_pages, read_lines(spark, pages), read_lines(spark, links), output
    )


def versions(spark: SparkSession, folder: str) -> DataFrame:
    """List the versions of a graph store, dictionary or classifier, newest first."""
    return VersionedFolder(spark, folder).history().orderBy("version", ascending=False)


def restore(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """Roll back to an earlier version. No data is copied or deleted, so the rollback is reversible."""
    VersionedFolder(spark, folder).restore(version)
    return versions(spark, folder)


def query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a named query over a data directory and write the result as a Parquet table of the same name."""
    return write_table(
        plans.named_queries()[name](spark, data), join_path(output, name)
    )


COMMANDS: Sequence[Callable[..., DataFrame | None]] = (
    train_income,
    merge_census,
    promote_income,
    check_drift,
    publish,
    consume,
    ingest,
    prepare_live,
    relay,
    train_batches,
    train_rounds,
    score,
    score_live,
    load_graph,
    load_links,
    update_graph,
    graph_changes,
    graph_metrics,
    predict_edits,
    refit_edits,
    positional_metrics,
    refit_by_position,
    train_edits,
    score_edits,
    versions,
    restore,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result. Its scratch files are removed afterwards."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if "topic" in options:
        options["topic"] = _open_topic_from_options(
            options["topic"], *map(options.pop, TOPIC_OPTIONS)
        )
    spark = SparkSession.getActiveSession() or build_session(
        f"tallygraph {command.__name__}"
    )
    with scratch_scope():
        result = command(spark, **options)
        if result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallygraph", description="Learn from tables, message streams and graphs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        param_names = list(inspect.signature(command).parameters)[1:]
        for name in [*param_names, *(TOPIC_OPTIONS if "topic" in param_names else ())]:
            subparser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])
    return parser


def _open_topic_from_options(
    location: str,
    per_trigger: int | None,
    client: Sequence[str],
    client_file: Path | None,
) -> Topic:
    file_settings = client_file.read_text().splitlines() if client_file else []
    return open_topic(
        location, per_trigger, parse_client_settings([*file_settings, *client])
    )


def _load_graph(
    spark: SparkSession, store: str, page_files: str | None, link_files: str | None
) -> Graph:
    if (page_files is None) != (link_files is None):
        raise SystemExit(
            "Give both --page-files and --link-files, or neither to reuse the store."
        )
    if page_files is None:
        return Graph.load(spark, store)
    return pages_job.load_graph(
        read_lines(spark, page_files), read_lines(spark, link_files), store
    )
