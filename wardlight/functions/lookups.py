"""Small static lookup tables embedded in the query plan as literals."""

import json
import zlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENTRIES_PER_BUCKET = 8


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build one literal from a nested Python value, which is far cheaper than a ``lit`` per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def map_lookup(key: Column, entries: Mapping[str, object], value_type: str) -> Column:
    """Look up a string key, or return null. Large maps are hash-bucketed as Spark scans maps linearly."""
    buckets = [{} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)]
    for entry_key, value in entries.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    bucket_index = (F.crc32(key) % len(buckets)).cast("int") if len(buckets) > 1 else 0
    return nested_literal(buckets, f"array<map<string,{value_type}>>")[bucket_index][
        key
    ]


def name_at(names: Iterable[str], index: Column) -> Column:
    """Return the name at a zero-based index."""
    return nested_literal(list(names), "array<string>")[index]


def first_match(rules: Iterable[tuple[Column, object]], default: object) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or the default."""
    case_expr = F.when(F.lit(False), default)
    for condition, value in rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def map_to_group(
    value: Column, groups: Mapping[str, Sequence], default: str | None
) -> Column:
    """Map a value to the name of its group. Null and unmatched values map to the default."""
    return first_match(
        ((value.isin(*members), name) for name, members in groups.items()), default
    )
