"""Jobs that process exported page and link files and the stored graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygraph.graph.centrality import graph_metrics
from tallygraph.graph.components import merge_components, strongly_connected_components
from tallygraph.graph.degrees import degrees
from tallygraph.graph.model import (
    ENDPOINT_COLUMNS,
    Graph,
    build_vertices,
    flag_known_endpoints,
    join_endpoints,
    resolve_edges,
)
from tallygraph.graph.validation import sort_out_edges
from tallygraph.learning.elastic_net import LinearModel, Penalty, fit_elastic_net
from tallygraph.learning.regression import (
    TRAIN_SHARE,
    regression_pipeline,
    evaluate_splits,
    split_examples,
    fit_and_predict_splits,
)
from tallygraph.operators.cleaning import filter_finite_records
from tallygraph.operators.encoding import index_strings
from tallygraph.operators.joins import checkpoint_and_check_size, lookup_join
from tallygraph.operators.merging import (
    upsert_non_null_values,
    get_latest_per_key,
    union_all,
)
from tallygraph.operators.ordering import positional_join, add_row_index
from tallygraph.operators.splitting import train_test_split
from tallygraph.schemas import (
    DEGREE_FEATURES,
    EDITS_FROM_DEGREES_TASK,
    EDITS_FROM_GRAPH_TASK,
    GRAPH_FEATURES,
    LINE_KEY,
    PAGE_METRICS_SCHEMA,
    PAGES_SCHEMA,
)
from tallygraph.sources.delimited import (
    read_delimited_with_schema,
    read_export_lines,
    write_sorted_csv,
)
from tallygraph.sources.records import (
    LINK_FILE_FORMAT,
    PAGE_FILE_FORMAT,
    RecordFormat,
    is_well_formed,
    load_records,
    parse_lines,
    parse_text,
    read_records,
)
from tallygraph.sources.reports import format_metrics_report, write_report
from tallygraph.storage import (
    checkpoint,
    join_path,
    require_no_path_overlap,
    new_scratch_path,
    stage,
    write_table,
)
from tallygraph.versions import VersionedFolder

# Header names for the `GRAPH_FEATURES` columns in a metrics file that has no id column.
POSITIONAL_HEADER = ("Indegree", "Outdegree", "NumSCC", "betweenness", "closeness")


def pages_to_vertices(pages: DataFrame) -> DataFrame:
    return pages.withColumnRenamed("page_id", "id")


def vertices_to_pages(vertices: DataFrame) -> DataFrame:
    return vertices.withColumnRenamed("id", "page_id")


def get_latest_pages(page_records: DataFrame) -> DataFrame:
    """Deduplicate an export by `page_id`, keeping the last record in file order."""
    return get_latest_per_key(
        page_records.select(*LINE_KEY, *PAGES_SCHEMA.names), "page_id", LINE_KEY
    ).select(*PAGES_SCHEMA.names)


def read_exported_page_ids(page_lines: DataFrame) -> DataFrame:
    return checkpoint(
        pages_to_vertices(read_records(page_lines, PAGE_FILE_FORMAT))
        .select("id")
        .distinct()
    )


def read_exported_graph(page_lines: DataFrame, link_lines: DataFrame) -> Graph:
    """Build a graph from an export's page ids and links, for analyses that don't need a stored copy."""
    links = stage(
        read_records(link_lines, LINK_FILE_FORMAT).select(*ENDPOINT_COLUMNS), "links"
    )
    return Graph.from_tables(read_exported_page_ids(page_lines), links)


def load_graph(page_lines: DataFrame, link_lines: DataFrame, store: str) -> Graph:
    """Load an export as the next version of `store`, readable with `Graph.load(spark, store)`.

    Every input line is accounted for. In addition to `vertices` and `edges`, the version contains `page_lines` and
    `link_lines` (parsed records and malformed lines) and `unresolved` (links with an unknown endpoint).
    """
    spark = page_lines.sparkSession
    with VersionedFolder(spark, store).publishing() as folder:
        pages = load_records(
            page_lines, PAGE_FILE_FORMAT, join_path(folder, "page_lines")
        ).records
        links = load_records(
            link_lines, LINK_FILE_FORMAT, join_path(folder, "link_lines")
        ).records
        vertices = write_table(
            pages_to_vertices(get_latest_pages(pages)), join_path(folder, "vertices")
        )
        resolved, unresolved = sort_out_edges(
            vertices, links, new_scratch_path(spark, "links")
        )
        write_table(unresolved, join_path(folder, "unresolved"))
        return Graph(
            vertices,
            write_table(resolved.select(*ENDPOINT_COLUMNS), join_path(folder, "edges")),
        )


def load_link_graph(link_lines: DataFrame, n_declared: int, store: str) -> Graph:
    """Load a graph from link files only. Ids 0 to `n_declared` - 1 are `declared` vertices, even if isolated.

    Endpoints outside that range also become vertices, so no links are dropped if `n_declared` is too small. The next
    version of the store contains `vertices`, `edges` and `link_lines` (parsed records and malformed lines).
    """
    with VersionedFolder(link_lines.sparkSession, store).publishing() as folder:
        links = load_records(
            link_lines, LINK_FILE_FORMAT, join_path(folder, "link_lines")
        ).records.select(*ENDPOINT_COLUMNS)
        undeclared = links.select(
            F.explode(F.array(*ENDPOINT_COLUMNS)).alias("id")
        ).filter(~F.col("id").between(0, n_declared - 1))
        declared = build_vertices(links.sparkSession, n_declared).withColumn(
            "declared", F.lit(True)
        )
        vertices = declared.union(
            undeclared.distinct().withColumn("declared", F.lit(False))
        )
        return Graph(
            write_table(vertices, join_path(folder, "vertices")),
            write_table(links, join_path(folder, "edges")),
        )


def export_graph_metrics(graph: Graph, output: str) -> DataFrame:
    """Write each page's degrees, component, betweenness and closeness to the sorted CSV `graph_metrics`.

    Returns the metrics read back from that file.
    """
    metrics = checkpoint(vertices_to_pages(graph_metrics(graph)))
    path = join_path(output, "graph_metrics")
    write_sorted_csv(metrics, ["page_id"], path)
    return read_graph_metrics(metrics.sparkSession, path)


def export_positional_metrics(graph: Graph, path: str) -> None:
    """Write the graph metrics as CSV in page id order, omitting the ids, for consumers that match rows by position."""
    metrics = checkpoint(graph_metrics(graph)).toDF("id", *POSITIONAL_HEADER)
    write_sorted_csv(metrics, ["id"], path, columns=POSITIONAL_HEADER)


def read_graph_metrics(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited_with_schema(spark, path, PAGE_METRICS_SCHEMA, sep=",")


def page_features(pages: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each page's encoded type, attributes, graph metrics and edit count.

    Raises `ValueError` unless `pages` and `metrics` match one-to-one on `page_id`.
    """
    ids = pages.select("page_id", F.lit(1).alias("n_pages")).unionByName(
        metrics.select("page_id", F.lit(1).alias("n_metrics")), allowMissingColumns=True
    )
    counts = ids.groupBy("page_id").agg(
        F.count("n_pages").alias("n_pages"), F.count("n_metrics").alias("n_metrics")
    )
    mismatch = counts.filter("n_pages != 1 OR n_metrics != 1").first()
    if mismatch is not None:
        raise ValueError(
            f"Every page needs exactly one row of metrics, but found {mismatch.asDict()}."
        )
    return (
        _with_type_code(pages)
        .join(metrics, "page_id")
        .select(*EDITS_FROM_GRAPH_TASK.columns)
    )


def predict_edits(graph: Graph, output: str, penalty: Penalty = Penalty()) -> DataFrame:
    """Compute the graph metrics, then fit an elastic net that predicts edit counts from them and the page attributes.

    Writes the `graph_metrics` CSV, the `scores` table for the train and test splits, and a text `report`.
    """
    features = page_features(
        vertices_to_pages(graph.vertices), export_graph_metrics(graph, output)
    )
    scores = write_table(
        regression_pipeline(features, EDITS_FROM_GRAPH_TASK, penalty),
        join_path(output, "scores"),
    )
    _report_test_scores(scores, join_path(output, "report"))
    return scores


def predict_edits_from_metrics(
    page_lines: DataFrame,
    metrics_file: str,
    output: str,
    penalties: Sequence[Penalty] = (Penalty(),),
) -> DataFrame:
    """Fit one elastic net per penalty from page files and a stored metrics file, without reading any links.

    Writes `predictions` for the train and test splits, and a text `report` with one folder per penalty strength.
    """
    pages = checkpoint(get_latest_pages(read_records(page_lines, PAGE_FILE_FORMAT)))
    task = EDITS_FROM_GRAPH_TASK
    metrics = read_graph_metrics(page_lines.sparkSession, metrics_file)
    split_df = split_examples(page_features(pages, metrics), task)
    results = [
        (
            F.lit(float(penalty.strength)),
            fit_and_predict_splits(split_df, task, penalty),
        )
        for penalty in penalties
    ]
    scores = union_all(
        [
            evaluate_splits(df, task).withColumn("penalty", strength)
            for strength, df in results
        ]
    )
    _report_test_scores(scores, join_path(output, "report"), per="penalty")
    predictions = union_all(
        [df.withColumn("penalty", strength) for strength, df in results]
    )
    predictions = predictions.select(
        "penalty", "page_id", "side", task.label, "prediction"
    )
    return write_table(predictions, join_path(output, "predictions"))


def predict_edits_by_position(
    page_lines: DataFrame, metrics_file: str, output: str, penalty: Penalty = Penalty()
) -> DataFrame:
    """Fit an elastic net from page files and a metrics file that has no id column, without reading any links.

    Metrics rows are matched by position to pages in ascending id order, and the job fails if the row counts differ.
    Pages with missing values are marked 'skipped' only after that join. Writes the `predictions` table and a text
    `report`.
    """
    task = EDITS_FROM_GRAPH_TASK
    pages = checkpoint(get_latest_pages(read_records(page_lines, PAGE_FILE_FORMAT)))
    schema = StructType([PAGE_METRICS_SCHEMA[name] for name in GRAPH_FEATURES])
    joined = join_by_position(
        _with_type_code(pages).drop("page_name"), metrics_file, schema
    )
    joined = stage(
        train_test_split(
            joined.select("ordinal", *task.columns), TRAIN_SHARE, task.key
        ),
        "paired",
    )
    is_complete = F.forall(F.array(*task.features, task.label), F.isnotnull)
    split_df = joined.withColumn(
        "side", F.when(is_complete, F.col("side")).otherwise("skipped")
    )
    prediction = F.when(is_complete, F.col("prediction")).alias("prediction")
    output_columns = [
        "page_id",
        "ordinal",
        *GRAPH_FEATURES,
        "side",
        task.label,
        prediction,
    ]
    predictions = write_table(
        fit_and_predict_splits(split_df, task, penalty).select(*output_columns),
        join_path(output, "predictions"),
    )
    _report_test_scores(evaluate_splits(predictions, task), join_path(output, "report"))
    return predictions


def train_edit_model(graph: Graph, path: str, penalty: Penalty = Penalty()) -> None:
    """Fit and save a model that predicts edit counts from attributes and degrees, using all pages with finite values."""
    task = EDITS_FROM_DEGREES_TASK
    valid_pages = checkpoint(
        filter_finite_records(
            vertices_to_pages(degrees(graph)).select(*task.columns), task
        )
    )
    fit_elastic_net(valid_pages, task, penalty).save(valid_pages.sparkSession, path)


def score_export(
    model_path: str,
    known_pages: DataFrame,
    page_lines: DataFrame,
    link_lines: DataFrame,
    output: str,
) -> DataFrame:
    """Predict each exported page's edit count with a saved model. The prediction is null if a feature is missing.

    `is_new` flags pages whose `page_id` is not in `known_pages`. Writes the loaded `export`, including its malformed
    lines, and the `predictions` table.
    """
    task = EDITS_FROM_DEGREES_TASK
    model = LinearModel.load(page_lines.sparkSession, model_path)
    pages = vertices_to_pages(
        degrees(load_graph(page_lines, link_lines, join_path(output, "export")))
    )
    pages = pages.join(
        known_pages.select("page_id", F.lit(True).alias("is_known")), "page_id", "left"
    )
    is_complete = F.forall(F.array(*task.features), F.isnotnull)
    prediction = F.when(is_complete, model.prediction()).alias("prediction")
    predictions = pages.select(
        "page_id",
        F.isnull("is_known").alias("is_new"),
        *DEGREE_FEATURES,
        task.label,
        prediction,
    )
    return write_table(predictions, join_path(output, "predictions"))


def join_by_position(pages: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Join the CSV export at `path`, which has no id column, by row position to the pages in ascending id order.

    Fails if the row counts differ. A malformed line keeps its position and yields nulls.
    """
    lines = parse_text(
        read_export_lines(pages.sparkSession, path),
        F.col("line_text"),
        RecordFormat(schema, quoted=True),
    )
    joined = positional_join(
        pages, lines.select(*LINE_KEY, *schema.names), ["page_id"], LINE_KEY
    )
    return joined.drop(*LINE_KEY)


def audit_link_files(page_lines: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Count each file's lines by category: header, malformed, dangling, repeated (duplicates any earlier line) or new."""
    endpoints = [
        F.when(is_well_formed(), F.col(name)).alias(name) for name in ENDPOINT_COLUMNS
    ]
    link_counts = (
        parse_lines(link_lines, LINK_FILE_FORMAT)
        .groupBy("file_id", *endpoints)
        .agg(F.count("*").alias("n"))
    )
    flagged = flag_known_endpoints(
        read_exported_page_ids(page_lines), stage(link_counts, "pairs")
    )
    is_resolved = F.col("src_known") & F.col("dst_known")
    data_counts = flagged.groupBy("file_id").agg(
        F.sum("n").alias("n_data"),
        F.sum(F.when(F.col("src").isNull(), F.col("n"))).alias("n_malformed"),
        F.sum(F.when(is_resolved, F.col("n"))).alias("n_resolved"),
    )
    first_occurrences = (
        flagged.filter(is_resolved)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.min("file_id").alias("file_id"))
    )
    new_link_counts = first_occurrences.groupBy("file_id").agg(
        F.count("*").alias("n_new")
    )
    line_counts = link_lines.groupBy("file_id").agg(F.count("*").alias("n_lines"))
    return (
        line_counts.join(data_counts, "file_id", "left")
        .join(new_link_counts, "file_id", "left")
        .fillna(0)
        .selectExpr(
            "file_id",
            "n_lines",
            "n_lines - n_data AS n_header",
            "n_malformed",
            "n_data - n_malformed - n_resolved AS n_dangling",
            "n_resolved - n_new AS n_repeated",
            "n_new",
        )
    )


def merge_page_export(
    stored_pages: DataFrame, page_lines: DataFrame, output: str
) -> DataFrame:
    """Upsert a page export into the stored pages. Nulls in a page's latest record don't overwrite stored values.

    Writes `export` (parsed records and quarantined lines) and the merged `pages` table.
    """
    require_no_path_overlap(stored_pages, join_path(output, "pages"))
    exported_pages = load_records(
        page_lines, PAGE_FILE_FORMAT, join_path(output, "export")
    ).records
    merged = upsert_non_null_values(
        stored_pages.select(*PAGES_SCHEMA.names),
        get_latest_pages(exported_pages),
        "page_id",
    )
    return write_table(merged, join_path(output, "pages"))


def merge_graph_export(
    pages: DataFrame,
    links: DataFrame,
    page_lines: DataFrame,
    link_lines: DataFrame,
    store: str,
) -> Graph:
    """Upsert an export's pages into a graph and replace the outgoing links of only those pages.

    `links` may have unknown endpoints, which the export can resolve. The result is published as the next version of
    `store`, with each link's `origin` set to 'export' or 'store'.
    """
    with VersionedFolder(pages.sparkSession, store).publishing() as folder:
        return _write_merged_graph(pages, links, page_lines, link_lines, folder)


def update_graph(store: str, page_lines: DataFrame, link_lines: DataFrame) -> Graph:
    """Merge an export into the latest version of `store`, as in `merge_graph_export`. Safe for concurrent readers."""
    spark = page_lines.sparkSession
    with VersionedFolder(spark, store).publishing() as folder:
        stored_graph = Graph.load(spark, store)
        return _write_merged_graph(
            vertices_to_pages(stored_graph.vertices),
            stored_graph.edges,
            page_lines,
            link_lines,
            folder,
        )


def renumber_pages(pages: DataFrame, links: DataFrame, output: str) -> DataFrame:
    """Index the pages from 0 in ascending id order. Writes the `numbering` and the deduplicated, reindexed `links`."""
    page_index = write_table(
        add_row_index(pages.select("page_id"), ["page_id"], "no"),
        join_path(output, "numbering"),
    )
    indexed_links = join_endpoints(
        links.select(*ENDPOINT_COLUMNS), pages_to_vertices(page_index)
    )
    link_counts = indexed_links.groupBy("src_no", "dst_no", *ENDPOINT_COLUMNS).agg(
        F.count("*").alias("n_links")
    )
    return write_table(link_counts, join_path(output, "links"))


def refresh_components(graph: Graph, new_since: str, output: str) -> DataFrame:
    """Compute strongly connected components from links added before `new_since` (UTC), then merge in the newer links.

    Links with a null timestamp are treated as old. Writes the `before` and `after` tables, and returns each vertex's
    component label in both, with a `grew` flag for components that increased in size.
    """
    is_new = F.col("added_at") >= F.lit(new_since).cast("timestamp_ntz")
    old_graph = Graph(
        graph.vertices, graph.edges.filter(~F.coalesce(is_new, F.lit(False)))
    )
    before = write_table(
        strongly_connected_components(old_graph), join_path(output, "before")
    )
    after = write_table(
        merge_components(before, graph.edges.select(*ENDPOINT_COLUMNS)),
        join_path(output, "after"),
    )
    before = before.toDF("id", "component_before", "size_before")
    joined = before.join(after.toDF("id", "component_after", "size_after"), "id")
    return joined.selectExpr(
        "id", "component_before", "component_after", "size_after > size_before AS grew"
    )


def _write_merged_graph(
    pages: DataFrame,
    links: DataFrame,
    page_lines: DataFrame,
    link_lines: DataFrame,
    folder: str,
) -> Graph:
    exported_pages = stage(
        get_latest_pages(read_records(page_lines, PAGE_FILE_FORMAT)), "exported-pages"
    )
    merged = upsert_non_null_values(
        pages.select(*PAGES_SCHEMA.names), exported_pages, "page_id"
    ).drop("action")
    vertices = write_table(pages_to_vertices(merged), join_path(folder, "vertices"))

    source_ids, is_small = checkpoint_and_check_size(
        exported_pages.select(F.col("page_id").alias("src"))
    )
    retained_links = lookup_join(
        links.drop("origin"), source_ids, "src", "left_anti", is_small
    ).withColumn("origin", F.lit("store"))
    exported_links = stage(
        read_records(link_lines, LINK_FILE_FORMAT).select(*ENDPOINT_COLUMNS),
        "exported-links",
    )
    exported_links = lookup_join(
        exported_links, source_ids, "src", "left_semi", is_small
    ).withColumn("origin", F.lit("export"))
    edges = resolve_edges(
        vertices, retained_links.unionByName(exported_links, allowMissingColumns=True)
    )
    return Graph(vertices, write_table(edges, join_path(folder, "edges")))


def _with_type_code(pages: DataFrame) -> DataFrame:
    return index_strings(pages, ["page_type"]).withColumnRenamed(
        "page_type", "type_code"
    )


def _report_test_scores(scores: DataFrame, path: str, per: str | None = None) -> None:
    test_scores = scores.filter(F.col("side") == "test")
    write_report(
        format_metrics_report(test_scores, {"rmse": "rmse", "r2": "r2", "mae": "mae"}),
        path,
        per=per,
    )
