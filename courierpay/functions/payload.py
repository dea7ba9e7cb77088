"""Reading and writing the staging payload text.

Staging keeps each feed record as a Python dict display: single-quoted
strings (double-quoted when the string holds an apostrophe and no double
quote), ``None`` for null, numbers exactly as the feed wrote them. Spark has
no reader for that form, so these are small Python UDFs that convert one value
at a time inside the tasks, record texts in Arrow batches and the far larger
feed pages a few at a time; everything around them (joins, grouping, merges)
stays in Spark.

* :func:`literal_fields` reads chosen fields of a payload into a struct of
  text values plus each value's kind, keeping numbers as their exact text so
  that decimal rounding happens on the written digits, not on a float.
* :func:`canonical_json` rewrites a payload as compact JSON with sorted keys.
* :func:`feed_records` splits a feed page body (a JSON array) into records
  written in the staging form.
* :func:`name_key` folds a name for case- and space-blind matching.
"""

from __future__ import annotations

import ast
import datetime as dt
import json
import re
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

# Kinds of payload values as reported by literal_fields.
STR, INT, FLOAT, NONE, BOOL, OTHER = "str", "int", "float", "none", "bool", "other"

_SIGNS = (ast.USub, ast.UAdd)

# Payloads of single-quoted strings without escapes, None and plain numbers need no parser.
_TEXT = r"'[^'\\\x00-\x1f]*'"
_FIELD = rf"({_TEXT}): ({_TEXT}|None|-?(?:0|[1-9][0-9]{{0,30}})[.][0-9]{{1,30}}|-?[1-9][0-9]{{0,30}}|0)"
_FIELDS = re.compile(_FIELD)
_PLAIN = re.compile(rf"\{{{_FIELD}(?:, {_FIELD})*\}}")


def _segment(text: str, raw: bytes, node: ast.AST) -> str:
    if node.lineno == node.end_lineno == 1:
        return raw[node.col_offset:node.end_col_offset].decode("utf-8")
    return ast.get_source_segment(text, node) or ""


def _value(text: str, raw: bytes, node: ast.AST):
    """(kind, text) of one literal value, or None when it is not a literal."""
    if isinstance(node, ast.Constant):
        v = node.value
        if v is None:
            return NONE, None
        if isinstance(v, bool):
            return BOOL, "True" if v else "False"
        if isinstance(v, str):
            return STR, v
        if isinstance(v, int):
            return INT, str(v)
        if isinstance(v, float):
            return FLOAT, _segment(text, raw, node).replace("_", "")
    if (isinstance(node, ast.UnaryOp) and isinstance(node.op, _SIGNS)
            and isinstance(node.operand, ast.Constant)
            and type(node.operand.value) in (int, float)):
        kind, digits = _value(text, raw, node.operand)
        sign = "-" if isinstance(node.op, ast.USub) else ""
        if kind == INT and sign:
            return INT, str(-node.operand.value)
        return kind, sign + digits
    try:
        return OTHER, repr(ast.literal_eval(node))
    except (ValueError, TypeError, SyntaxError, MemoryError, RecursionError):
        return None


def _plain_value(written: str) -> tuple[str, str | None]:
    if written[0] == "'":
        return STR, written[1:-1]
    if written == "None":
        return NONE, None
    return FLOAT if "." in written else INT, written


def parse_literal(text: str | None) -> dict[str, tuple[str, str | None]] | None:
    """A payload's fields as {key: (kind, text)}, or None when it is no dict literal."""
    if text is None:
        return None
    if _PLAIN.fullmatch(text):
        return {key[1:-1]: _plain_value(value) for key, value in _FIELDS.findall(text)}
    return parse_any_literal(text)


def parse_any_literal(text: str) -> dict[str, tuple[str, str | None]] | None:
    """:func:`parse_literal` by Python's own parser, which reads every form."""
    try:
        node = ast.parse(text, mode="eval").body
    except (SyntaxError, ValueError, MemoryError, RecursionError):
        return None
    if not isinstance(node, ast.Dict):
        return None
    raw = text.encode("utf-8")
    out: dict[str, tuple[str, str | None]] = {}
    for key, value in zip(node.keys, node.values):
        if key is None:
            return None
        k = _value(text, raw, key)
        v = _value(text, raw, value)
        if k is None or v is None:
            return None
        if k[0] == STR:
            out[k[1]] = v
    return out


def literal_fields(text: Column, fields: Sequence[str]) -> Column:
    """Struct of ``readable`` plus, per field, its text ``<f>`` and kind ``<f>__kind``.

    A missing field has NULL text and kind; a ``None`` value has NULL text
    and kind ``none``. Unreadable payloads have ``readable`` false.
    """
    fields = list(fields)
    schema = StructType([StructField("readable", BooleanType())] + [
        StructField(name, StringType()) for f in fields for name in (f, f + "__kind")])
    columns = [c.name for c in schema.fields]

    @pandas_udf(schema)
    def read(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            parsed = parse_literal(t)
            if parsed is None:
                rows.append([False] + [None] * (2 * len(fields)))
                continue
            row = [True]
            for f in fields:
                kind, value = parsed.get(f, (None, None))
                row.extend((value, kind))
            rows.append(row)
        return pd.DataFrame(rows, columns=columns)

    # Marked non-deterministic so the optimizer never copies the call into
    # every field reference: each payload is parsed once per plan.
    return read.asNondeterministic()(text)


def _json_value(kind: str, value: str | None, original) -> str:
    if kind == NONE:
        return "null"
    if kind == BOOL:
        return "true" if value == "True" else "false"
    if kind == STR:
        return json.dumps(value, ensure_ascii=False)
    if kind in (INT, FLOAT):
        return value
    return json.dumps(original, ensure_ascii=False, sort_keys=True, separators=(",", ":"),
                      default=str)


def to_canonical_json(text: str | None) -> str | None:
    """Compact JSON with keys sorted by code point; numbers keep their written digits."""
    parsed = parse_literal(text)
    if parsed is None:
        return None
    parts = []
    for key in sorted(parsed):
        kind, value = parsed[key]
        original = ast.literal_eval(value) if kind == OTHER else None
        parts.append(json.dumps(key, ensure_ascii=False) + ":" + _json_value(kind, value, original))
    return "{" + ",".join(parts) + "}"


@pandas_udf(StringType())
def canonical_json(texts: pd.Series) -> pd.Series:
    """Column version of :func:`to_canonical_json`."""
    return texts.map(to_canonical_json)


class _Number(str):
    """A JSON number kept as written; displayed without quotes."""

    def __repr__(self) -> str:
        return str.__str__(self)


def staging_texts(body: str) -> list[str]:
    """Records of one feed page body in the staging text form.

    Raises ValueError when the body is not a JSON array: a page like that is
    an error response served with a success status, and staging its keys as
    records would corrupt the load.
    """
    try:
        records = json.loads(body, parse_float=_Number, parse_int=_Number)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"feed page body is not JSON: {str(body)[:80]!r}") from exc
    if not isinstance(records, list):
        raise ValueError(f"feed page body is not a JSON array: {str(body)[:80]!r}")
    return [repr(r) for r in records]


@udf(ArrayType(StringType()), useArrow=False)
def feed_records(body: str) -> list[str]:
    """Column version of :func:`staging_texts` (fails the task on a non-array body).

    Not by Arrow, whose batches count rows: thousands of pages, each with all its
    records, would be in a worker's memory at once.
    """
    return staging_texts(body)


def fold_name(name: str | None) -> str | None:
    """NFKC, full case folding, outer white space removed and inner runs made one space."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


@pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Column version of :func:`fold_name`."""
    return names.map(fold_name)


def field(parsed: Column, name: str) -> Column:
    return parsed[name]


def kind(parsed: Column, name: str) -> Column:
    return parsed[name + "__kind"]


def wall_time(value: dt.datetime) -> Column:
    """A wall-clock time as a literal that no session or machine zone shifts."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def as_timestamp(text: Column) -> Column:
    """Payload time text 'YYYY-MM-DD HH:MM:SS[.ffffff]' as a timestamp_ntz (NULL if malformed)."""
    written = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$")
    return F.when(written, text.try_cast("timestamp_ntz"))


def exact_number(parsed: Column, name: str) -> Column:
    """A number with all its written decimals; NULL for other kinds and from 10^10 on."""
    return F.when(kind(parsed, name).isin(INT, FLOAT), field(parsed, name).try_cast("decimal(38,28)"))


def whole_number(parsed: Column, name: str) -> Column:
    """An int or a float with no fraction, as a long; NULL otherwise (strings included)."""
    v = exact_number(parsed, name)
    return F.when(v == F.floor(v), v.try_cast("long"))


def cents(parsed: Column, name: str) -> Column:
    """A number rounded once, half away from zero, to cents; NULL unless below 10^12 in size."""
    rounded = field(parsed, name).try_cast("decimal(38,2)")
    return F.when(kind(parsed, name).isin(INT, FLOAT) & (F.abs(rounded) < F.lit(10 ** 12)),
                  rounded.try_cast("decimal(14,2)"))
