"""JSON text of any shape to one typed row per value."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tablekit.operators.columns import q

# Rows that a task gathers before it hands them on.
_BATCH_ROWS = 10_000
_VALUES = [("path", pa.string()), ("type", pa.string()), ("string_value", pa.string()),
           ("number_value", pa.float64()), ("boolean_value", pa.bool_()), ("malformed", pa.string())]


def json_values(text: str) -> Iterator[tuple]:
    """Path (a JSON Pointer), type, and the value as string, number or boolean, for every single value of an object.

    Text that is not one JSON object raises ``ValueError``. The last of several
    members with one name counts.
    """
    try:
        # Without these, Python would take NaN and Infinity for numbers, and refuse very long integers.
        root = json.loads(text, parse_constant=_refuse, parse_int=float)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    if not isinstance(root, dict):
        raise ValueError("not an object")
    waiting = [("", root)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            waiting += [(f"{path}/{_storable(k).replace('~', '~0').replace('/', '~1')}", v) for k, v in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}/{i}", v) for i, v in enumerate(value)]
        elif isinstance(value, str):
            yield path, "string", _storable(value), None, None
        elif isinstance(value, bool):
            yield path, "boolean", None, None, value
        elif value is None:
            yield path, "null", None, None, None
        else:
            yield path, "number", None, value, None


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def _storable(text: str) -> str:
    """The text with U+FFFD for halves of character pairs, which escapes can name but no file can hold."""
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def explode_json(df: DataFrame, key: str, col: str) -> DataFrame:
    """``key`` with every single value of the JSON objects in ``col``, one typed row each.

    Text that is not an object, or nested too deeply to read, gives one row that
    holds it in ``malformed`` and nothing else; NULL gives no row.
    """
    rows = df.where(q(col).isNotNull()).select(q(key), q(col).alias("__tk_text"))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), *(pa.field(*v) for v in _VALUES)])
            found: list[tuple] = []
            for label, text in zip(batch[0].to_pylist(), batch[1]):
                try:
                    values = [(label, *v, None) for v in json_values(text.as_py())]
                except ValueError:
                    values = [(label, None, None, None, None, None, text.as_py())]
                found += values
                if len(found) >= _BATCH_ROWS:
                    yield _batch(found, schema)
                    found = []
            if found:
                yield _batch(found, schema)

    types = "path string, type string, string_value string, number_value double, boolean_value boolean, malformed string"
    return rows.mapInArrow(explode, f"`{key}` {df.schema[key].dataType.simpleString()}, {types}")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
