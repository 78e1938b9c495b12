"""Size checks that decide whether a side of a join may be broadcast."""

from __future__ import annotations

# A side estimated at most this large may be broadcast to every executor.
BROADCAST_BYTES_LIMIT = 64 * 1024 * 1024

# Rough in-memory bytes per value, by Spark type name (strings: a short code or label).
_VALUE_BYTES = {"bigint": 8, "double": 8, "int": 4, "boolean": 1, "date": 4, "timestamp": 8,
                "timestamp_ntz": 8, "string": 24}


def estimated_bytes(rows: int, schema) -> int:
    """Bytes a side of ``rows`` rows of ``schema`` takes once broadcast (an estimate)."""
    width = 16 + sum(_VALUE_BYTES.get(f.dataType.simpleString(), 32) for f in schema.fields)
    return rows * width


def can_broadcast(rows: int | None, schema) -> bool:
    """Whether ``rows`` rows of ``schema`` fit the broadcast limit."""
    return rows is not None and estimated_bytes(rows, schema) <= BROADCAST_BYTES_LIMIT
