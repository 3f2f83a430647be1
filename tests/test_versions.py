"""Tests for versioned stores under updates, crashes and concurrent writes. Failures and malformed lines are synthetic."""

from pathlib import Path

import pytest

from tallygraph.graph.history import graph_changes
from tallygraph.graph.model import Graph, publish_graph
from tallygraph.jobs import pages
from tallygraph.operators.encoding import CategoryDictionary
from tallygraph.plans import census as census_plans
from tallygraph.plans.files_sql import CENSUS_DELIVERY_UPSERT
from tallygraph.plans.inputs_sql import IS_CLEAN
from tallygraph.sources.topics import FolderTopic
from tallygraph.streaming import monitors
from tallygraph.versions import VersionedFolder
from tests.helpers import (
    census_line,
    make_census_df,
    write_stream_file,
    make_graph,
    make_lines_df,
    make_message,
    page_line,
    person,
    rows,
    run,
)


def fail(*_):
    raise OSError("made-up failure")


def publish(store: VersionedFolder) -> Path:
    with store.publishing() as version_dir:
        Path(version_dir).mkdir(parents=True)
    return Path(version_dir)


def test_load_raises_when_no_version_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no version"):
        Graph.load(spark, str(tmp_path))


def test_second_commit_from_same_base_version_fails(spark, tmp_path):
    store = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.publishing():
        committed_dir = publish(VersionedFolder(spark, str(tmp_path)))
    assert (store.versions(), store.folder()) == ([1], str(committed_dir))


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    other_writer_dir = publish(VersionedFolder(spark, str(tmp_path)))
    store = VersionedFolder(spark, str(tmp_path), keep=2)
    own_dirs = [publish(store) for _ in range(11)]
    assert store.versions() == [1, 11, 12]
    assert [path for path in (other_writer_dir, *own_dirs) if path.exists()] == [
        other_writer_dir,
        *own_dirs[-2:],
    ]


def test_slow_writer_fails_even_if_conflicting_commit_marker_expired(spark, tmp_path):
    slow_writer = VersionedFolder(spark, str(tmp_path))
    fast_writer = VersionedFolder(spark, str(tmp_path), keep=1)
    with pytest.raises(
        FileExistsError, match="is at version 2"
    ), slow_writer.publishing():
        publish(fast_writer)
        publish(fast_writer)
    assert slow_writer.versions() == [2]


def test_update_from_stale_version_writes_nothing(spark, tmp_path):
    store = VersionedFolder(spark, str(tmp_path))
    version_dirs = [publish(store), publish(store)]
    with pytest.raises(FileExistsError, match="follows version 1"), store.publishing(
        based_on=1
    ) as version_dir:
        Path(version_dir).mkdir()
    assert sorted(tmp_path.glob("v*")) == version_dirs


def test_restored_graph_is_current_and_superseded_version_stays_readable(
    spark, tmp_path, capsys
):
    store_path = str(tmp_path)
    for edges in ([(1, 2)], [(2, 1)]):
        publish_graph(make_graph(spark, [1, 2], edges), store_path)
    run("restore", folder=store_path, version=1)
    assert "is_current" in capsys.readouterr().out
    assert [
        rows(Graph.load(spark, store_path, version).edges) for version in (None, 2)
    ] == [[(1, 2)], [(2, 1)]]
    history = rows(
        VersionedFolder(spark, store_path).history(),
        "version",
        "restores",
        "is_current",
    )
    assert history == [(1, None, False), (2, None, False), (3, 1, True)]
    assert len(list(tmp_path.glob("v*"))) == 2
    with pytest.raises(FileNotFoundError, match="holds no version 9"):
        run("restore", folder=store_path, version=9)
    assert rows(VersionedFolder(spark, f"{store_path}/unused").history()) == []


def test_restored_data_is_retained_after_original_version_expires(spark, tmp_path):
    store = VersionedFolder(spark, str(tmp_path), keep=2)
    good_dir, bad_dir = publish(store), publish(store)
    assert VersionedFolder(spark, str(tmp_path)).restore(1) == 3
    publish(store)
    assert (store.versions(), store.folder(3)) == ([3, 4], str(good_dir))
    assert good_dir.exists() and not bad_dir.exists()


def test_failure_between_vertex_and_edge_writes_leaves_previous_graph_intact(
    spark, tmp_path
):
    publish_graph(make_graph(spark, [1, 2], [(1, 2)]), str(tmp_path))
    original_graph = Graph.load(spark, str(tmp_path))
    new_graph = make_graph(spark, [2, 3], [(3, 2), (3, 2)])
    with pytest.raises(Exception, match="made-up failure"):
        publish_graph(
            Graph(
                new_graph.vertices,
                new_graph.edges.filter("raise_error('made-up failure') IS NULL"),
            ),
            str(tmp_path),
        )
    graph_after_failure = Graph.load(spark, str(tmp_path))
    publish_graph(new_graph, str(tmp_path))
    for old_graph in (
        original_graph,
        graph_after_failure,
        Graph.load(spark, str(tmp_path), version=1),
    ):
        assert (rows(old_graph.vertices), rows(old_graph.edges)) == (
            [(1,), (2,)],
            [(1, 2)],
        )
    expected_changes = [
        (1, "removed", 0, 1, 0),
        (2, "unchanged", 0, 0, 0),
        (3, "added", 1, 0, 0),
    ]
    assert (
        rows(graph_changes(original_graph, Graph.load(spark, str(tmp_path))))
        == expected_changes
    )


def test_store_updates_in_place_after_failed_load(spark, tmp_path, monkeypatch):
    store_path = str(tmp_path / "store")
    export_dfs = make_lines_df(
        spark, {1: ["h", *map(page_line, (1, 2))]}
    ), make_lines_df(spark, {1: ["h", "1,2", "2,1"]})
    pages.load_graph(*export_dfs, store_path)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(pages, "sort_out_edges", fail)
        pages.load_graph(export_dfs[0].limit(0), export_dfs[1], store_path)
    (tmp_path / "pages.tsv").write_text("\n".join(["h", *map(page_line, (2, 3))]))
    (tmp_path / "links.csv").write_text("h\n2,3\n2,1")
    run(
        "update-graph",
        store=store_path,
        pages=tmp_path / "pages.tsv",
        links=tmp_path / "links.csv",
    )
    run("graph-changes", store=store_path, since=1, output=tmp_path)
    expected_changes = [
        (1, "unchanged", 0, 0, 1),
        (2, "relinked", 1, 0, 1),
        (3, "added", 0, 0, 0),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/graph_changes")) == expected_changes


def test_loaded_dictionary_is_isolated_from_later_stream_updates(spark, tmp_path):
    topic_dir, dictionaries = tmp_path / "topic", []
    for start_offset, races in ((0, "ab"), (10, "bbc")):
        write_stream_file(
            topic_dir,
            [
                make_message(0, offset, census_line(1, race=race))
                for offset, race in enumerate(races, start_offset)
            ],
        )
        monitors.running_dictionary(
            FolderTopic(str(topic_dir)).stream(spark), str(tmp_path / "out")
        )
        dictionaries.append(
            CategoryDictionary.load(spark, f"{tmp_path}/out/dictionary")
        )
    census_df = make_census_df(spark, [person(1, race="b")])
    assert [
        dictionary.encode(census_df, ["race"]).first().race
        for dictionary in dictionaries
    ] == [1, 0]
    changes_df = (
        dictionaries[0]
        .changes_to(dictionaries[1])
        .filter("column_name = 'race'")
        .drop("column_name")
    )
    assert rows(changes_df) == [
        ("a", 0, 1, "moved"),
        ("b", 1, 0, "moved"),
        ("c", None, 2, "added"),
    ]


def test_model_promotion_evaluates_both_models_on_new_test_set(spark, data_dir, sql):
    def get_split_counts(table: str) -> tuple:
        return sql.sql(
            f"""SELECT count(*) FILTER (NOT tests), count(*) FILTER (tests), count(*) FILTER (tests AND income = 'low')
            FROM (SELECT *, CAST('0x' || md5('1:' || x)[1:8] AS BIGINT) % 10000 >= 8000 AS tests FROM {table})
            WHERE {IS_CLEAN}"""
        ).fetchall()[0]

    new, old = sorted(
        census_plans.income_model_promotion_job(spark, data_dir).collect()
    )
    old_counts = get_split_counts("census_records")
    new_counts = get_split_counts(f"({CENSUS_DELIVERY_UPSERT})")
    assert (old[:4], new[:4]) == (
        ("old", old_counts[0], *new_counts[1:]),
        ("new", *new_counts),
    )
    assert (new.is_kept, old.is_kept) == (
        new.n_correct > old.n_correct,
        new.n_correct <= old.n_correct,
    )
    assert min(old.n_correct, new.n_correct) > new.n_class0 + 0.03 * new.n_test
