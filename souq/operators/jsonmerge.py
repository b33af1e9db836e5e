"""Shallow JSON object merge.

Incoming top-level keys replace old ones whole (nested objects are not merged
and JSON nulls are kept); keys only in the old object stay.  Objects are
handled as ``map<string, variant>`` and written back as compact JSON text;
``to_sorted_json`` puts its keys in order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJ = "map<string,variant>"


def as_map(json_text: Column) -> Column:
    """JSON object text as a map, the last of repeated keys winning; NULL when the
    text is not an object."""
    parsed = F.try_variant_get(F.try_parse_json(json_text), "$", OBJ)
    # The parser refuses an object with repeated keys; read as a list of entries it is whole.
    entries = F.map_entries(F.from_json(json_text, OBJ, {"mode": "PERMISSIVE"}))
    keys = F.transform(entries, lambda e: e["key"])
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    return F.coalesce(parsed, F.map_from_entries(last))


def merged_text(old: Column, new: Column) -> Column:
    """The JSON text ``old`` overlaid by the map ``new``; text that is no JSON object stays as it is."""
    known = as_map(old)
    unreadable = known.isNull() & (F.trim(old) != "") & (F.trim(old) != "null")
    return F.when(unreadable, old).otherwise(F.to_json(shallow_merge(known, new)))


def shallow_merge(old: Column, new: Column) -> Column:
    """``old`` overlaid by ``new`` (both maps); a NULL side counts as empty."""
    empty = F.create_map().cast(OBJ)
    o = F.coalesce(old, empty)
    n = F.coalesce(new, empty)
    kept = F.map_filter(o, lambda k, _v: ~F.array_contains(F.map_keys(n), k))
    return F.map_concat(kept, n)


def drop_keys(m: Column, *keys: str) -> Column:
    return F.map_filter(m, lambda k, _v: ~k.isin(*keys))


def without_keys(json_text: Column, *keys: str) -> Column:
    """JSON object text without ``keys``; text that is no JSON object stays as it is."""
    return F.coalesce(F.to_json(drop_keys(as_map(json_text), *keys)), json_text)


def to_sorted_json(m: Column) -> Column:
    """Compact JSON object text with keys in ascending order."""
    entries = F.array_sort(F.map_entries(m), lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0))
    return F.to_json(F.map_from_entries(entries))
