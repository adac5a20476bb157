"""Strict, type-aware parsing of JSON payloads.

Spark's built-in parsers are unsuitable for validation: they ignore trailing content, and either
conflate ``7`` with ``"7"`` and null with a missing key, or reject bare NaN and duplicate keys.
Payloads are therefore parsed in Arrow batches. A single regex match routes nearly all of them to
a vectorized fast path using Arrow's native reader. The rest fall back to row-by-row parsing.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.json as arrow_json
from pyspark.sql import Column
from pyspark.sql import functions as F

from probewatch.functions.columns import ColumnOrName, as_column

STRING = "string"
NUMBER = "number"
BOOLEAN = "boolean"
ABSENT = "absent"

_TYPE_NAMES = {
    str: STRING,
    int: NUMBER,
    float: NUMBER,
    bool: BOOLEAN,
    type(None): "null",
    list: "array",
    dict: "object",
}
_VALUE_TYPES = {STRING: pa.string(), NUMBER: pa.float64()}

# Byte-level patterns for the subset of the JSON grammar that the fast path accepts.
_SPACE = r"[ \t\r\n]*"
_COMMA = f"{_SPACE},{_SPACE}"
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d\d?)?"
_ASCII = r"[ !#-\[\]-~]"
_MULTIBYTE = r"(?:[\xc2-\xdf]|(?:[\xe1-\xec]|\xf0[\x90-\xbf])[\x80-\xbf])[\x80-\xbf]"
_ESCAPE = r'\\["\\/bfnrt]|\\u[0-9a-cA-C][[:xdigit:]]{3}'
_STRING = f'"(?:{_ASCII}|{_MULTIBYTE}|{_ESCAPE})*"'
_EXTRA_SCALAR = f'"{_ASCII}*"|{_NUMBER}|true|false|null'
_EXTRA_DEPTH = 2

_FLAT_MEMBER = rf'{_SPACE}"\w*+"{_SPACE}:{_SPACE}(?:"{_ASCII}*+"|{_NUMBER}|true|false|null){_SPACE}'
_FLAT_OBJECT = rf"\A{_SPACE}\{{{_FLAT_MEMBER}(?:,{_FLAT_MEMBER}){{0,63}}\}}{_SPACE}\z"


def parse_json_fields(payload: ColumnOrName, schema: Mapping[str, str]) -> Column:
    """Parse the top-level keys in ``schema``, which maps each to ``STRING`` or ``NUMBER``.

    Returns a struct with ``is_json`` (whether the payload is exactly one UTF-8 JSON value) and a
    ``(type, value)`` struct per key. ``type`` is the actual JSON type, or ``ABSENT``. On a type
    mismatch, ``value`` is null for number fields and the JSON text for string fields. Duplicate
    keys use the last value, and bare ``NaN``, ``Infinity`` and ``-Infinity`` parse as numbers.
    """
    fast_path_pattern = _build_fast_path_pattern(schema)
    fields = [
        f"{key} struct<type string, value {_VALUE_TYPES[schema[key]]}>"
        for key in schema
    ]

    @F.arrow_udf(", ".join(["is_json boolean", *fields]))
    def read_json_keys(payloads: pa.Array) -> pa.Array:
        is_fast_path = np.asarray(
            pc.match_substring_regex(payloads, fast_path_pattern).fill_null(False)
        )
        try:
            fast_results = _parse_vectorized(payloads.filter(is_fast_path), schema)
        except pa.ArrowInvalid:
            return _parse_row_by_row(payloads, schema)
        results = pa.concat_arrays(
            [fast_results, _parse_row_by_row(payloads.filter(~is_fast_path), schema)]
        )
        positions = np.where(
            is_fast_path,
            np.cumsum(is_fast_path),
            len(fast_results) + np.cumsum(~is_fast_path),
        )
        return results.take(positions - 1)

    return read_json_keys(as_column(payload).cast("binary"))


def normalize_json_values(payload: ColumnOrName) -> Column:
    """Replace string values with ``""`` and numbers with 0 in flat ASCII objects.

    Other payloads are unchanged. The result preserves ``key_types`` and is identical for nearly
    all messages from a device fleet.
    """
    text = as_column(payload).cast("string")
    strings_masked = F.regexp_replace(
        text, rf'("\w*+"){_SPACE}:{_SPACE}"[^"]*+"', '$1:""'
    )
    normalized = F.regexp_replace(strings_masked, rf":{_SPACE}-?\d[\d.eE+-]*+", ":0")
    return F.when(text.rlike(_FLAT_OBJECT), normalized.cast("binary")).otherwise(
        as_column(payload)
    )


def key_types(payload: ColumnOrName) -> Column:
    """Return ``(key, type)`` for each top-level key; empty unless the payload is a single object."""

    @F.arrow_udf("array<struct<key string, type string>>")
    def json_key_types(payloads: pa.Array) -> pa.Array:
        entries = [
            [
                (_encode_utf8(key), _TYPE_NAMES[type(value)])
                for key, value in (obj or {}).items()
            ]
            for obj in _parse_objects(payloads)
        ]
        return pa.array(
            entries, pa.list_(pa.struct({"key": pa.string(), "type": pa.string()}))
        )

    return json_key_types(as_column(payload).cast("binary"))


def _parse_vectorized(payloads: pa.Array, schema: Mapping[str, str]) -> pa.StructArray:
    all_payloads = pa.ListArray.from_arrays([0, len(payloads)], payloads)
    json_lines = pc.binary_join(all_payloads, pa.scalar(b"\n", payloads.type))[
        0
    ].as_buffer()
    table = arrow_json.read_json(
        pa.BufferReader(json_lines),
        arrow_json.ReadOptions(use_threads=False, block_size=json_lines.size + 1),
        arrow_json.ParseOptions(
            explicit_schema=pa.schema(
                {key: _VALUE_TYPES[json_type] for key, json_type in schema.items()}
            ),
            unexpected_field_behavior="ignore",
        ),
    )
    parsed = {
        key: (pa.repeat(schema[key], len(table)), table[key].combine_chunks())
        for key in schema
    }
    return _as_struct(pa.repeat(True, len(payloads)), parsed)


def _parse_row_by_row(payloads: pa.Array, schema: Mapping[str, str]) -> pa.StructArray:
    objects = list(_parse_objects(payloads))
    parsed = {}
    for key, json_type in schema.items():
        convert = _as_text if json_type == STRING else _as_number
        types = [
            _TYPE_NAMES[type(obj[key])] if obj and key in obj else ABSENT
            for obj in objects
        ]
        values = [convert(obj.get(key)) if obj else None for obj in objects]
        parsed[key] = (
            pa.array(types, pa.string()),
            pa.array(values, _VALUE_TYPES[json_type]),
        )
    return _as_struct(
        pa.array([obj is not None for obj in objects], pa.bool_()), parsed
    )


def _as_struct(
    is_json: pa.Array, parsed: Mapping[str, tuple[pa.Array, pa.Array]]
) -> pa.StructArray:
    fields = [
        pa.StructArray.from_arrays(pair, ["type", "value"]) for pair in parsed.values()
    ]
    return pa.StructArray.from_arrays([is_json, *fields], ["is_json", *parsed])


def _parse_objects(payloads: pa.Array) -> Iterator[dict | None]:
    """Yield each payload as a dict, using ``{}`` for non-object JSON and None for invalid JSON."""
    decoder = json.JSONDecoder(
        parse_int=lambda text: int(text) if len(text) < 300 else float(text)
    )
    for payload in payloads.fill_null(b"").to_numpy(zero_copy_only=False):
        try:
            value = decoder.decode(payload.decode())
        except (ValueError, RecursionError):
            yield None
        else:
            yield value if isinstance(value, dict) else {}


def _as_number(value: Any) -> float | None:
    return float(value) if _TYPE_NAMES[type(value)] == NUMBER else None


def _as_text(value: Any) -> bytes | None:
    if value is None:
        return None
    if isinstance(value, str):
        return _encode_utf8(value)
    return _encode_utf8(json.dumps(value, ensure_ascii=False, separators=(",", ":")))


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing lone surrogates, which JSON allows but UTF-8 cannot represent."""
    return text.encode(errors="replace")


def _build_fast_path_pattern(schema: Mapping[str, str]) -> str:
    """Build a regex for objects with ``len(schema)`` correctly typed expected keys and any extras."""

    def member_pattern(name: str, value: str) -> str:
        return f'"{name}"{_SPACE}:{_SPACE}(?:{value})'

    def list_pattern(item: str) -> str:
        return f"{_SPACE}(?:(?:{item})(?:{_COMMA}(?:{item}))*{_SPACE})?"

    value = _EXTRA_SCALAR
    for _ in range(_EXTRA_DEPTH):
        value = rf"{_EXTRA_SCALAR}|\[{list_pattern(value)}\]|\{{{list_pattern(member_pattern(_ASCII + '*', value))}\}}"
    extra = member_pattern(_build_exclusion_pattern(schema), value)
    expected = "|".join(
        member_pattern(key, _STRING if schema[key] == STRING else _NUMBER)
        for key in schema
    )
    segment = f"(?:{extra}{_COMMA})*(?:{expected})"
    members = f"{_COMMA.join([segment] * len(schema))}(?:{_COMMA}{extra})*"
    return rf"^{_SPACE}\{{{_SPACE}{members}{_SPACE}\}}{_SPACE}$"


def _build_exclusion_pattern(names: Collection[str]) -> str:
    """Build a regex for word-character names not in ``names``. Arrow does not support lookahead."""
    first_chars = sorted({name[0] for name in names if name})
    alternatives = [rf"[^\W{''.join(first_chars)}]\w*"]
    alternatives += [
        c + _build_exclusion_pattern([n[1:] for n in names if n.startswith(c)])
        for c in first_chars
    ]
    return f"(?:{'|'.join(alternatives)})" + ("" if "" in names else "?")
