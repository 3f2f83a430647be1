"""Check physical plans for expected optimisations and disallowed operators."""

import re

import pytest

from tallygraph.plans import census, files, links, network, streams
from tallygraph.plans.inputs import read_clean_census
from tallygraph.session import settings
from tallygraph.sources.lines import drop_header_lines
from tallygraph.sources.tables import read_table
from tests.helpers import capture_executed_plans, get_physical_plan

QUERIES = [
    files.census_schema_inference,
    census.encode_new_files,
    streams.topic_backfill_records,
    streams.topic_offset_audit,
    links.page_degrees,
    links.most_linked_pages,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, data_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython",
        get_physical_plan(query(spark, data_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        files.graph_load_job,
        census.census_feature_vectors,
        streams.stream_count_batches,
        network.strong_components,
    ],
    ids=lambda query: query.__name__,
)
def test_intermediate_plans_avoid_cross_joins_and_row_wise_udfs(spark, data_dir, query):
    plans = capture_executed_plans(spark, lambda: query(spark, data_dir).collect())
    assert len(plans) > 1 and not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", "".join(plans)
    )


def test_header_detection_does_not_sort(spark, data_dir):
    plans = capture_executed_plans(
        spark,
        lambda: drop_header_lines(
            read_table(spark, data_dir, "census_lines")
        ).collect(),
    )
    assert "Sort" not in "".join(plans)


def test_page_degrees_shuffles_links_twice_without_broadcast(spark, data_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        final_plan = get_physical_plan(links.page_degrees(spark, data_dir)).partition(
            "== Initial Plan =="
        )[0]
    # The src and dst joins each shuffle links and pages; nothing else is partitioned by either key.
    assert len(re.findall(r"Exchange hashpartitioning\((?:src|dst)#", final_plan)) <= 4
    assert not re.search(r"hashpartitioning\(\w+#\d+L, (?:src|dst)#", final_plan)


def test_page_degrees_reads_only_id_columns(spark, data_dir):
    schemas = set(
        re.findall(
            r"ReadSchema: struct<(.*?)>",
            get_physical_plan(links.page_degrees(spark, data_dir)),
        )
    )
    assert schemas == {"page_id:bigint", "src:bigint,dst:bigint"}


def test_page_degrees_respects_broadcast_threshold(spark, data_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100}):
        assert "Broadcast" not in get_physical_plan(links.page_degrees(spark, data_dir))


def test_messages_are_split_only_once(spark, data_dir):
    final_plan = get_physical_plan(
        streams.topic_backfill_records(spark, data_dir)
    ).partition("== Initial Plan ==")[0]
    assert final_plan.count("split(") == 1


def test_cleaning_filters_are_pushed_down(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        pushed_filters = re.search(
            r"PushedFilters: \[(.*?)\]",
            get_physical_plan(read_clean_census(spark, data_dir)),
        )[1]
    assert (
        "IsNotNull(age)" in pushed_filters
        and "Not(EqualTo(occupation,?))" in pushed_filters
    )
