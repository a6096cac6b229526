"""Load feed schemas from JSON files so that an export's schema can evolve without a code change.

``<feed>.json`` lists the columns in file order, each as ``{"name": ..., "type": ...}`` with the type
``string``, ``double`` or ``bigint``. Trailing columns may be marked ``"optional": true``.
"""

from __future__ import annotations

import json
import re
from dataclasses import replace
from importlib.resources import files

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tillhouse.schema import LOAD_TIME, PRICE, TEXT, LONG, Feed, columns
from tillhouse.sources.files import HadoopFileSystem

_TYPES_BY_NAME = {
    data_type.simpleString(): data_type for data_type in (TEXT, PRICE, LONG)
}


class SchemaFileError(Exception):
    """Raised when a feed's schema file is missing or invalid."""


def load_feed_schema(
    spark: SparkSession, feed: Feed, folder: str | None = None
) -> Feed:
    """Return the feed with its schema loaded from ``folder``, or from the bundled schema file by default."""
    file_name = f"{feed.name}.json"
    try:
        if folder is None:
            return _with_parsed_schema(
                feed,
                (files("tillhouse") / "feeds" / file_name).read_text(encoding="utf-8"),
            )
        return _with_parsed_schema(
            feed, HadoopFileSystem(spark, folder).read_text(f"{folder}/{file_name}")
        )
    except (Py4JJavaError, ValueError, KeyError, TypeError) as exc:
        raise SchemaFileError(
            f"can't use the schema file {file_name}: {type(exc).__name__}: {exc}"
        ) from exc


def _with_parsed_schema(feed: Feed, schema_json: str) -> Feed:
    entries = json.loads(schema_json)
    names = [entry["name"] for entry in entries]
    optional = [entry["name"] for entry in entries if entry.get("optional")]
    if not all(re.fullmatch(r"[A-Za-z_]\w*", name) for name in names):
        raise ValueError("column names may hold only letters, digits and underscores")
    if len({*map(str.lower, names), LOAD_TIME}) <= len(names):
        raise ValueError(
            f"column names must differ from each other and from {LOAD_TIME}"
        )
    required = names[: len(names) - len(optional)]
    if required + optional != names or not set(feed.key) <= set(required):
        raise ValueError(
            f"the key {feed.key} is required, and optional columns come last"
        )
    schema = columns(
        **{entry["name"]: _TYPES_BY_NAME[entry["type"]] for entry in entries}
    )
    return replace(feed, schema=schema, optional=tuple(optional))
