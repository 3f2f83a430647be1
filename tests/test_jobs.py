"""End-to-end tests that run the jobs through the CLI on real files. Malformed lines are synthetic test data."""

import pytest

from tallygraph import storage
from tallygraph.graph.model import Graph
from tallygraph.jobs import census, pages
from tallygraph.schemas import LINKS_SCHEMA, PAGES_SCHEMA
from tallygraph.session import create_small_df
from tallygraph.sources import topics
from tallygraph.sources.delimited import write_sorted_csv
from tallygraph.sources.lines import read_lines
from tallygraph.sources.topics import FolderTopic
from tallygraph.versions import VersionedFolder
from tests.helpers import (
    CENSUS_HEADER,
    census_line,
    make_census_df,
    make_lines_df,
    page_line,
    person,
    rows,
    run,
    read_output_lines,
)

SMALL_MODEL_PARAMS = {"trees": 3, "depth": 3}


@pytest.fixture
def census_files(tmp_path):
    folder = tmp_path / "census"
    folder.mkdir()
    bad_lines = [CENSUS_HEADER, "cut,off", census_line(900, occupation="?")]
    (folder / "1.csv").write_text(
        "\n".join([CENSUS_HEADER, *map(census_line, range(300)), *bad_lines]) + "\n"
    )
    (folder / "2.csv").write_text(
        "\r\n".join([CENSUS_HEADER.upper(), *map(census_line, range(300, 500))])
    )
    return folder


@pytest.fixture
def stored_census(spark, tmp_path):
    make_census_df(
        spark, [person(0, age=99), *map(person, range(1, 400))]
    ).write.parquet(str(tmp_path / "stored"))
    return tmp_path / "stored"


def test_training_from_files_writes_report_and_quarantines_malformed_lines(
    spark, census_files, tmp_path
):
    run(
        "train-income",
        input=census_files,
        output=tmp_path / "out",
        **SMALL_MODEL_PARAMS,
    )
    (report,) = read_output_lines(tmp_path / "out" / "report")
    scores = dict(item.split(" = ") for item in report.split(", "))
    assert (
        list(scores) == ["accuracy", "precision", "recall", "f1"]
        and float(scores["accuracy"]) > 0.9
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/census/part=quarantine"), "line_text"
    ) == [("cut,off",)]


def test_census_merge_is_idempotent(spark, census_files, stored_census, tmp_path):
    run(
        "merge-census",
        records=stored_census,
        input=census_files,
        output=tmp_path / "first",
    )
    run(
        "merge-census",
        records=tmp_path / "first" / "records",
        input=census_files,
        output=tmp_path / "second",
    )
    first_df, second_df = (
        spark.read.parquet(f"{tmp_path}/{name}/records") for name in ("first", "second")
    )
    assert dict(first_df.groupBy("action").count().collect()) == {
        "updated": 1,
        "unchanged": 399,
        "inserted": 101,
    }
    assert rows(first_df.drop("action")) == rows(
        second_df.filter("action = 'unchanged'").drop("action")
    )
    with pytest.raises(ValueError, match="holds the input"):
        run(
            "merge-census",
            records=tmp_path / "first" / "records",
            input=census_files,
            output=tmp_path / "first",
        )


def test_consumer_jobs_process_published_lines(
    spark, census_files, stored_census, tmp_path
):
    topic = tmp_path / "topic"
    run("publish", input=census_files, topic=topic)
    run("ingest", topic=topic, output=tmp_path / "landed")
    status_counts_df = (
        spark.read.parquet(f"{tmp_path}/landed/messages").groupBy("status").count()
    )
    assert dict(status_counts_df.collect()) == {
        "clean": 500,
        "missing": 1,
        "malformed": 1,
    }

    run(
        "train-batches",
        topic=topic,
        output=tmp_path / "models",
        batch_size=150,
        models=2,
        **SMALL_MODEL_PARAMS,
    )
    assert [
        line.startswith("accuracy = ")
        for line in read_output_lines(tmp_path / "models" / "reports")
    ] == [True, True]

    for _ in range(2):
        run(
            "score",
            records=stored_census,
            topic=topic,
            output=tmp_path / "scores",
            **SMALL_MODEL_PARAMS,
        )
    assert rows(spark.read.parquet(f"{tmp_path}/scores/messages"), "x") == sorted(
        zip(range(500)), key=str
    )


def test_relay_rerun_does_not_publish_duplicates(spark, census_files, tmp_path):
    for _ in range(2):
        run(
            "relay",
            input=census_files,
            topic=tmp_path / "topic",
            output=tmp_path / "out",
        )
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("topic", "out/messages")
    ] == [502, 502]


@pytest.mark.parametrize("stop", ["while moving files", "before the receipt"])
def test_relay_delivers_each_line_exactly_once_after_publish_failure(
    spark, census_files, tmp_path, monkeypatch, stop
):
    lines_df = read_lines(spark, str(census_files))
    topic = FolderTopic(str(tmp_path / "topic"), messages_per_file=200)

    def move_then_fail(*args):
        storage.move(*args)
        fail()

    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        if stop == "while moving files":
            patch.setattr(topics, "move", move_then_fail)
        patch.setattr(census, "write_table", fail)
        census.relay_census(lines_df, topic, str(tmp_path / "out"))
    assert topic.read(spark).count() > 0
    assert rows(
        census.relay_census(lines_df, topic, str(tmp_path / "out")), "x"
    ) == sorted(zip(range(500)), key=str)
    assert topic.read(spark).count() == 502


def test_graph_store_is_built_from_link_files_only(spark, tmp_path):
    (tmp_path / "links.csv").write_text(
        "\n".join(["src,dst", "0,1", "0,1", "-4,7", "x,y"])
    )
    for _ in range(2):
        run(
            "load-links",
            links=tmp_path / "links.csv",
            n_vertices=3,
            store=tmp_path / "store",
        )
    graph = Graph.load(spark, str(tmp_path / "store"))
    assert rows(graph.vertices) == [
        (-4, False),
        (0, True),
        (1, True),
        (2, True),
        (7, False),
    ]
    assert rows(graph.edges) == [(-4, 7), (0, 1), (0, 1)]


def test_saved_edit_model_scores_new_export(spark, tmp_path):
    missing_value_line = page_line(91).replace("\t0.5\t", "\t\t")
    files = {
        "old.tsv": map(page_line, range(60)),
        "new.tsv": [page_line(3), page_line(90), missing_value_line],
        "links.csv": ["3,90"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(["header", *lines]))
    paths = {"store": tmp_path / "store", "model": tmp_path / "model"}
    run(
        "load-graph",
        store=paths["store"],
        page_files=tmp_path / "old.tsv",
        link_files=tmp_path / "links.csv",
    )
    run("train-edits", **paths)
    run(
        "score-edits",
        **paths,
        pages=tmp_path / "new.tsv",
        links=tmp_path / "links.csv",
        output=tmp_path / "out",
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out/predictions")) == [
        (3, False, 0, 1, 33, pytest.approx(33, abs=1)),
        (90, True, 1, 0, 123, pytest.approx(123, abs=1)),
        (91, True, 0, 0, 3, None),
    ]


def test_graph_is_loaded_once_and_reused(spark, tmp_path):
    (tmp_path / "pages.tsv").write_text(
        "\n".join(["Page ID", page_line(3, "Old"), *map(page_line, range(80)), "cut"])
    )
    (tmp_path / "links.csv").write_text(
        "\n".join(["src,dst", "0,1", "0,1", "1,2", "2,0", "2,3", "3,999", "x,y"])
    )
    store = tmp_path / "store"
    for _ in range(2):
        run(
            "load-graph",
            store=store,
            page_files=tmp_path / "pages.tsv",
            link_files=tmp_path / "links.csv",
        )
    graph = Graph.load(spark, str(store))
    assert (graph.vertices.count(), graph.edges.count()) == (80, 5)
    unresolved_df = spark.read.parquet(
        f"{VersionedFolder(spark, str(store)).folder()}/unresolved"
    )
    assert rows(unresolved_df, "src", "dst", "verdict") == [(3, 999, "unknown_dst")]

    run("predict-edits", store=store, output=tmp_path / "out")
    assert read_output_lines(tmp_path / "out" / "graph_metrics")[:5] == [
        "page_id,in_degree,out_degree,component,betweenness,closeness",
        f"0,1,1,0,1.0,{2 / 3}",
        f"1,1,1,0,2.0,{2 / 3}",
        f"2,1,2,0,3.0,{2 / 3}",
        "3,1,0,3,0.0,0.5",
    ]
    (report,) = read_output_lines(tmp_path / "out" / "report")
    assert float(dict(item.split(" = ") for item in report.split(", "))["r2"]) > 0.99

    metrics_path = tmp_path / "out" / "graph_metrics"
    run(
        "refit-edits",
        pages=tmp_path / "pages.tsv",
        metrics=metrics_path,
        output=tmp_path / "again",
    )
    assert [line[:12] for line in read_output_lines(tmp_path / "again" / "report")] == [
        report[:12]
    ]
    assert spark.read.parquet(f"{tmp_path}/again/predictions").count() == 80


def test_named_query_is_written_as_parquet(spark, data_dir, tmp_path):
    run("query", name="graph_integrity", data=data_dir, output=tmp_path / "result")
    assert spark.read.parquet(f"{tmp_path}/result/graph_integrity").count() == 6


def test_export_merge_replaces_links_only_for_exported_pages(spark, tmp_path):
    pages_df = create_small_df(
        spark, [(n, *[None] * 12) for n in (1, 2, 3)], PAGES_SCHEMA
    )
    links_df = create_small_df(
        spark, [(1, 2), (2, 3), (3, 4), (3, 4), (3, 8), (None, 1)], LINKS_SCHEMA
    )
    export_dfs = make_lines_df(
        spark, {1: ["h", *map(page_line, (1, 2, 4))]}
    ), make_lines_df(spark, {1: ["h", "1,3", "3,1", "4,9"]})
    merged = pages.merge_graph_export(
        pages_df, links_df, *export_dfs, str(tmp_path / "first")
    )
    remerged = pages.merge_graph_export(
        pages.vertices_to_pages(merged.vertices),
        merged.edges,
        *export_dfs,
        str(tmp_path / "second"),
    )
    assert (
        rows(merged.edges)
        == rows(remerged.edges)
        == [(1, 3, "export"), (3, 4, "store"), (3, 4, "store")]
    )
    assert rows(merged.vertices) == rows(remerged.vertices)


def test_features_require_exactly_one_metrics_row_per_page(spark):
    pages_df = create_small_df(spark, [(n, *[None] * 12) for n in (1, 2)], PAGES_SCHEMA)
    with pytest.raises(ValueError, match="exactly one row"):
        pages.page_features(
            pages_df, create_small_df(spark, zip([1, 1]), "page_id bigint")
        )


def test_metrics_file_without_ids_is_joined_by_position(spark, tmp_path):
    metrics_df = spark.range(40).selectExpr("id * 10 AS page_id", "id * 7 % 5 AS score")
    write_sorted_csv(metrics_df, ["page_id"], str(tmp_path), columns=["score"])
    schema = metrics_df.select("score").schema
    ids_df = metrics_df.select("page_id").repartition(3)
    assert rows(
        pages.join_by_position(ids_df, str(tmp_path), schema), "page_id", "score"
    ) == rows(metrics_df)
    with pytest.raises(ValueError, match="by position"):
        pages.join_by_position(ids_df.filter("page_id > 0"), str(tmp_path), schema)
