"""Table schemas and prediction task definitions (key, label and feature columns)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CENSUS_SCHEMA = _build_schema(
    x=LongType(),
    age=IntegerType(),
    workclass=StringType(),
    fnlwgt=IntegerType(),
    education=StringType(),
    educational_num=IntegerType(),
    marital_status=StringType(),
    occupation=StringType(),
    relationship=StringType(),
    race=StringType(),
    gender=StringType(),
    capital_gain=IntegerType(),
    capital_loss=IntegerType(),
    hours_per_week=IntegerType(),
    native_country=StringType(),
    income=StringType(),
)

PAGES_SCHEMA = _build_schema(
    page_id=LongType(),
    page_name=StringType(),
    created_at=TimestampNTZType(),
    page_type=StringType(),
    louvain_community=LongType(),
    final_in_degree=IntegerType(),
    ec_estimate=FloatType(),
    pageview_share=FloatType(),
    num_edits=IntegerType(),
    unique_editors=IntegerType(),
    talk_edits=IntegerType(),
    talk_editors=IntegerType(),
    page_size=IntegerType(),
)

LINKS_SCHEMA = _build_schema(src=LongType(), dst=LongType())

TIMESTAMPED_LINKS_SCHEMA = _build_schema(
    src=LongType(), dst=LongType(), added_at=TimestampNTZType()
)

PAGE_METRICS_SCHEMA = _build_schema(
    page_id=LongType(),
    in_degree=LongType(),
    out_degree=LongType(),
    component=LongType(),
    betweenness=DoubleType(),
    closeness=DoubleType(),
)

LINES_SCHEMA = _build_schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)

MESSAGES_SCHEMA = _build_schema(
    partition_id=LongType(),
    msg_offset=LongType(),
    topic=StringType(),
    sent_at=TimestampNTZType(),
    msg_key=BinaryType(),
    payload=BinaryType(),
)

# Composite keys that uniquely identify and order file lines and topic messages.
LINE_KEY = ("file_id", "line_no")
MESSAGE_KEY = ("partition_id", "msg_offset")


@dataclass(frozen=True)
class PredictionTask:
    """The key, label and feature columns of a supervised learning task.

    `key` identifies a record and determines its train/test split. `features` are in feature vector order.
    `unknown` is the placeholder for missing values in the `unknown_in` columns.
    """

    key: str
    label: str
    features: tuple[str, ...]
    unknown_in: tuple[str, ...] = ()
    unknown: str = "?"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.features, self.label)


INCOME_TASK = PredictionTask(
    key="x",
    label="income",
    features=tuple(CENSUS_SCHEMA.names[1:-1]),
    unknown_in=("occupation", "native_country"),
)

PAGE_FEATURES = (
    "ec_estimate",
    "pageview_share",
    "unique_editors",
    "talk_edits",
    "talk_editors",
    "page_size",
)
DEGREE_FEATURES = ("in_degree", "out_degree")
GRAPH_FEATURES = (*DEGREE_FEATURES, "component", "betweenness", "closeness")

EDITS_FROM_PAGE_FEATURES_TASK = PredictionTask(
    key="page_id", label="num_edits", features=PAGE_FEATURES
)
EDITS_FROM_DEGREES_TASK = PredictionTask(
    key="page_id", label="num_edits", features=(*PAGE_FEATURES, *DEGREE_FEATURES)
)
EDITS_FROM_GRAPH_TASK = PredictionTask(
    key="page_id",
    label="num_edits",
    features=("type_code", "louvain_community", *PAGE_FEATURES, *GRAPH_FEATURES),
)
