"""Schemas and readers for the input tables.

A data directory holds one ``<name>.parquet`` file or directory per table. Timestamps are timezone-naive
UTC. Nulls are meaningful (no purchase, a return visit), so they are not filled on load.
"""

import re
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

EMBEDDING_DIMENSION = 64

SCHEMAS = {
    "web_sessions": """
        fullvisitorid string, visitid bigint, visit_date string, table_suffix string, channelgrouping string,
        totals struct<transactions: bigint, newvisits: bigint, bounces: bigint,
                      timeonsite: bigint, pageviews: bigint>,
        device struct<operatingsystem: string, ismobile: boolean, devicecategory: string>,
        geonetwork struct<country: string>,
        trafficsource struct<source: string, medium: string>,
        hits array<struct<
            ecommerceaction: struct<action_type: string>,
            product: array<struct<v2productname: string, v2productcategory: string,
                                  productquantity: bigint, localproductrevenue: bigint>>>>""",
    "taxi_trips": """
        trip_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
        passenger_count bigint, trip_distance double, pickup_longitude double, pickup_latitude double,
        dropoff_longitude double, dropoff_latitude double, fare_amount double, tolls_amount double""",
    "tournament_games": """
        game_id bigint, season bigint, round bigint, days_from_epoch bigint, game_date date, game_day string,
        win_seed string, win_market string, win_name string, win_alias string, win_school_ncaa string,
        lose_seed string, lose_market string, lose_name string, lose_alias string, lose_school_ncaa string""",
    "team_seasons": """
        team string, season bigint, pace_rank bigint, poss_40min double, pace_rating double,
        efficiency_rank bigint, pts_100poss double, efficiency_rating double""",
    "soccer_events": """
        id bigint, matchid bigint, competition string, playerid bigint, eventname string, subeventname string,
        tags array<struct<id: bigint>>, positions array<struct<x: bigint, y: bigint>>""",
    "soccer_players": "wyid bigint, firstname string, lastname string",
    "order_items": """
        id bigint, order_id bigint, user_id bigint, status string, created_at timestamp_ntz,
        order_delivered_date date, order_return_date date, sale_price double, cost double""",
    "shop_users": "user_id bigint, traffic_source string, age bigint, city string, state string",
    "questions": """
        id bigint, revision bigint, title string, score bigint, view_count bigint, topic string,
        embedding array<float>""",
    "search_queries": """
        query_id bigint, query_text string, embedding array<float>, image_embedding array<float>""",
    "doc_pages": """
        file_name string, page_num bigint, repo string, page_text string,
        images array<struct<img_path: string, img_desc: string, embedding: array<float>, content: binary>>""",
    "service_logs": """
        entry_id bigint, logged_at timestamp_ntz, received_at timestamp_ntz,
        resource struct<type: string, name: string>, severity string, service string, request_id bigint,
        media array<string>, body string""",
    "source_files": "file_id bigint, repo string, path string, content binary",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "lineitem": "l_orderkey bigint",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "customer": "c_custkey bigint, c_mktsegment string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, **nested_fields: Collection[str]
) -> DataFrame:
    """Read an input table with its declared schema, avoiding schema inference from the file footers.

    ``nested_fields`` prunes arrays of structs to the given fields, e.g. ``images=["img_path"]``. Spark prunes
    columns automatically, but reads every field of an exploded array when more than one field is used.
    """
    schema = StructType.fromDDL(SCHEMAS[name]) if nested_fields else SCHEMAS[name]
    for column, field_names in nested_fields.items():
        array_type = schema[column].dataType
        array_type.elementType = StructType(
            [field for field in array_type.elementType if field.name in field_names]
        )
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List a table's file paths in a ``file`` column without opening the files."""
    return spark.read.load(table_path(data_dir, name), "binaryFile").selectExpr(
        "_metadata.file_path AS file"
    )


def read_table_files(
    spark: SparkSession, data_dir: str, name: str, files: Collection[str]
) -> DataFrame:
    """Read a subset of a table's files, given paths as returned by ``list_table_files``."""
    escaped_paths = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files
    )
    is_directory = not any(file.endswith(table_path("", name)) for file in files)
    options = {"basePath": table_path(data_dir, name)} if is_directory else {}
    return spark.read.schema(SCHEMAS[name]).options(**options).parquet(*escaped_paths)
