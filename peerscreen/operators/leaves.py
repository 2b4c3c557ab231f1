"""Flatten arbitrary JSON payloads into rows of paths and typed values so that every field can be queried."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    exists,
    flatten,
    inline,
    lit,
    regexp_count,
    replace,
    sequence,
    struct,
    transform,
    when,
)

from peerscreen.functions import json_text
from peerscreen.functions.numbers import finite_or_null
from peerscreen.functions.text import strip
from peerscreen.scaling.projection import with_column_once

LEAF_SCHEMA = "ticker string, path string, depth bigint, json_type string, text_value string, number_value double"


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Return one ``LEAF_SCHEMA`` row per scalar, empty array and empty object inside each parseable ``info_json``.

    ``path`` is the value's JSON Pointer. For duplicate keys, the last value is kept. Each payload is expanded
    level by level within its partition until only leaves remain, so any depth takes one pass and no shuffle.
    """

    def expand_level(state: Column, _: Column) -> Column:
        nodes = state["nodes"]
        has_children = when(
            state["deeper"],
            exists(nodes, lambda node: _is_non_empty_container(node["raw"])),
        ).otherwise(False)
        return when(
            has_children,
            _build_traversal_state(flatten(transform(nodes, _expand_node)), True),
        ).otherwise(_build_traversal_state(nodes, False))

    raw = col("raw")
    roots = with_column_once(payloads, "raw", json_text.tag_strings(col("info_json")))
    root = struct(lit("").alias("path"), lit(0).alias("depth"), strip(raw).alias("raw"))
    candidate_depths = sequence(lit(1), regexp_count(raw, lit(r"[{\[]")))
    leaves = aggregate(
        candidate_depths, _build_traversal_state(array(root), True), expand_level
    )["nodes"]
    non_root_leaves = roots.select("ticker", inline(leaves)).filter(col("depth") > 0)
    return non_root_leaves.select(
        "ticker",
        "path",
        col("depth").cast("long"),
        json_text.type_name(raw).alias("json_type"),
        json_text.string_value(raw).alias("text_value"),
        finite_or_null(json_text.number_value(raw)).alias("number_value"),
    )


def _build_traversal_state(nodes: Column, should_continue: bool) -> Column:
    return struct(nodes.alias("nodes"), lit(should_continue).alias("deeper"))


def _is_non_empty_container(raw: Column) -> Column:
    return (
        raw.isNotNull()
        & (raw.startswith("{") | raw.startswith("["))
        & raw.rlike(r"\A.\s*+[^}\]]")
    )


def _expand_node(node: Column) -> Column:
    """Return an array of the node's children, or of the node itself if it is a leaf."""

    def build_child(path_segment: Column, raw: Column) -> Column:
        path = concat(node["path"], lit("/"), path_segment)
        return struct(
            path.alias("path"), (node["depth"] + 1).alias("depth"), raw.alias("raw")
        )

    def build_member_child(entry: Column) -> Column:
        escaped_key = replace(
            replace(entry["key"], lit("~"), lit("~0")), lit("/"), lit("~1")
        )
        return build_child(escaped_key, entry["value"])

    return (
        when(~_is_non_empty_container(node["raw"]), array(node))
        .when(
            node["raw"].startswith("{"),
            transform(json_text.members(node["raw"]), build_member_child),
        )
        .otherwise(
            transform(
                json_text.extract_array_elements(node["raw"]),
                lambda raw, index: build_child(index.cast("string"), raw),
            )
        )
    )
