"""Flatten JSON documents into (path, value) rows, one document at a time on the executors.

Nested objects join their keys with ``_`` (dots, spaces and hyphens in keys
become ``_``); a list yields its path with the list as compact JSON text and,
when its first element is an object, that object is flattened under the same
path.  Values keep their written form, such as ``10.0``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.jsontext import Number, compact, parse, scalar
from sitepulse.streaming.runner import ship_package

# Storage columns of raw fields: their prefix, and the longest identifier.
PREFIX, NAME_LIMIT = "raw_data_", 63
_NAMES = str.maketrans(". -", "___")


def fields_with_keys(text: str) -> dict[str, tuple[tuple[str, ...], str | None]]:
    """Path to original keys and value for every leaf and list of one JSON text; nothing if it is invalid or a single value.

    When two keys map to the same path, the greatest original key path wins.
    """
    try:
        root = parse(text)
    except ValueError:
        return {}
    if not isinstance(root, dict | list):
        return {}
    found: dict[str, tuple[tuple[str, ...], str | None]] = {}
    open_nodes: list[tuple[str, tuple[str, ...], object]] = [("", (), root)]
    while open_nodes:
        path, keys, node = open_nodes.pop()
        if isinstance(node, dict):
            for key, value in node.items():
                name = key.translate(_NAMES)
                open_nodes.append((f"{path}_{name}" if keys and path else name, (*keys, key), value))
            continue
        if isinstance(node, list):
            value = compact(node)
            if node and isinstance(node[0], dict):
                open_nodes.append((path, (*keys, ""), node[0]))
        else:
            value = None if node is None else str(node) if isinstance(node, str | Number) else scalar(node)
        if path not in found or keys > found[path][0]:
            found[path] = (keys, value)
    return found


def flat_fields(text: str) -> dict[str, str | None]:
    """Path to value for every leaf and list of one JSON text."""
    return {path: value for path, (_, value) in fields_with_keys(text).items()}


def promoted(text: Column, names: Sequence[str]) -> Column:
    """A struct of the named storage columns with their fields' values in a JSON text; null where it has none.

    When two fields get the same column name, the greatest original key path wins.
    """

    def of(body: str) -> dict[str, str | None]:
        found = sorted((keys, stored_name(path), value) for path, (keys, value) in fields_with_keys(body).items() if stored_name(path) in names)
        return {name: value for _, name, value in found}

    @F.arrow_udf(", ".join(f"`{name}` string" for name in names))
    def fields(texts: pa.Array) -> pa.Array:
        rows = [of(t.as_py()) if t.is_valid else {} for t in texts]
        return pa.StructArray.from_arrays([pa.array([row.get(name) for row in rows], pa.string()) for name in names], names=list(names))

    return fields(text)


def flatten_json(spark: SparkSession, docs: DataFrame, id_col: str, json_col: str) -> DataFrame:
    """``(id, path, value)`` for every leaf and list of every JSON text in ``docs``, one row a document."""
    ship_package(spark)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, paths, values = [], [], []
            for n, text in enumerate(batch.column(1)):
                fields = flat_fields(text.as_py()) if text.is_valid else {}
                owners += [n] * len(fields)
                paths += fields.keys()
                values += fields.values()
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int32())), pa.array(paths, pa.string()), pa.array(values, pa.string())],
                                             names=[id_col, "path", "value"])

    source = docs.select(F.col(id_col), F.col(json_col))
    return source.mapInArrow(rows, f"{id_col} {source.schema[id_col].dataType.simpleString()}, path string, value string")


def stored_name(path: str) -> str:
    """As ``column_name``, for one path."""
    return f"{PREFIX}{path}".lower()[:NAME_LIMIT]


def column_name(path_col: str = "path", prefix: str = PREFIX, limit: int = NAME_LIMIT) -> F.Column:
    """Storage column of a flattened path: prefixed, lower-cased, cut to the identifier limit."""
    return F.substring(F.lower(F.concat(F.lit(prefix), F.col(path_col))), 1, limit)
