"""Column expressions over the decoded JSON payload of a beacon.

The payload is parsed once into a ``map<string,string>`` with ``from_json``.
It is read as the first of two list members, the second being a fixed end mark:
trailing text, arrays and scalars then never pass for one object. The map keeps
repeated keys in order, so lookups take the last occurrence.

Spark's JSON reader rewrites numbers (``1.50`` to ``1.5``, ``1e3`` to ``1000.0``).
Payloads with such numbers have them turned into marked strings first, and
lookups take the mark off again, so every number keeps its own text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECTS = "array<map<string,string>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of payload"

# The number mark: a private-use character in front of the number's text.
_MARK = "\ue001"
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_REWRITTEN = r"[\[:,\s](?:-0|-?+\d++[.eE])"
_NEXT_NUMBER = rf"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)((?>{_NUMBER}))(?!\s*:)"""
_MARKED = rf"""(?:\A{_MARK}({_NUMBER})\z|"{_MARK}({_NUMBER})")"""

# y-M-d H:m:s with one- or two-digit fields and an optional fraction.
_ITIME = r"\A(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2}(?:\.\d+)?)\z"


def _mark_numbers(text: Column) -> Column:
    marked = F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_MARK}$2"')
    return F.when(text.rlike(_REWRITTEN), marked).otherwise(text)


def _unmark_numbers(text: Column) -> Column:
    return F.regexp_replace(text, _MARKED, "$1$2")


def json_members(text: Column) -> Column:
    """``text`` and the end mark parsed as the members of one JSON list."""
    closed = F.concat(F.lit("["), _mark_numbers(text), F.lit(f',{{"{_END}":0}}]'))
    return F.from_json(closed, _OBJECTS, _STRICT)


def object_entries(members: Column) -> Column:
    """Key/value map of a text that is exactly one JSON object, else NULL.

    ``members`` comes from :func:`json_members`, best as a column of its own, since
    it is used several times here. Strings give their content, numbers and
    booleans their JSON text and nested objects or arrays their JSON text; JSON
    null gives NULL. Numbers may carry a mark; read values with :func:`entry`.
    """
    ended = (F.size(members) == 2) & F.map_contains_key(F.get(members, 1), F.lit(_END))
    return F.when(ended, F.get(members, 0))


def _last(entries: Column, key: str) -> Column:
    from_end = F.array_position(F.reverse(F.map_keys(entries)), F.lit(key))
    # An absent key is at 0 from the end, which lies outside the values and gives NULL.
    return F.get(F.map_values(entries), (F.size(entries) - from_end).cast("int"))


def marked_entry(entries: Column, key: str) -> Column:
    """Value of the last key named ``key``, its numbers still marked; NULL when absent or JSON null."""
    return _last(entries, key)


def entry(entries: Column, key: str) -> Column:
    """Value of the last key named ``key``; NULL when absent or JSON null."""
    return _unmark_numbers(_last(entries, key))


def plain_text(marked: Column) -> Column:
    """``marked`` without marks. Few texts hold one, so only those are rewritten.

    ``marked`` is used several times here and is best a column of its own.
    """
    return F.when(F.contains(marked, F.lit(_MARK)), _unmark_numbers(marked)).otherwise(marked)


def field_with_fallback(top: Column, nested: Column, key: str) -> Column:
    """Top-level value when not null, else the one inside ``value``, else '-'."""
    return F.coalesce(_unmark_numbers(F.coalesce(_last(top, key), _last(nested, key))), F.lit("-"))


def _piece(text: Column, separator: str, index: int) -> Column:
    """First (0) or second (1) piece of ``text`` between separators.

    Empty pieces at the end do not exist and are NULL; text without the
    separator is one piece, even if empty.
    """
    full = F.rtrim(text, F.lit(separator))
    at = F.instr(full, separator)
    if index == 0:
        return F.when((full != "") | (text == ""), F.substring_index(full, separator, 1))
    return F.when(at > 0, F.substring_index(F.substr(full, at + 1), separator, 1))


def time_date(itime: Column) -> Column:
    """The date: the first piece between spaces."""
    return _piece(itime, " ", 0)


def time_clock(itime: Column) -> Column:
    """The clock: the second piece between spaces."""
    return _piece(itime, " ", 1)


def time_hour(clock: Column) -> Column:
    """First piece of the clock between colons."""
    return _piece(clock, ":", 0)


def time_minute(clock: Column) -> Column:
    """Second piece of the clock between colons."""
    return _piece(clock, ":", 1)


def client_time(itime: Column) -> Column:
    """The client ``itime`` text read as a UTC timestamp; NULL when not a valid one.

    Fractions are cut, not rounded, to microseconds.
    """
    return F.when(itime.rlike(_ITIME), F.concat(itime, F.lit("Z")).try_cast("timestamp"))
