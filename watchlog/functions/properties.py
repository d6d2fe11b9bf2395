"""Reading a top-level property out of Python-literal property bags.

Bags are written by the client as Python dict literals: single or double quoted
strings, ``True``/``False``/``None``, tuples, trailing commas.  JSON words such
as ``true`` or ``null`` are not Python literals, so such bags are unreadable.

A bag is decided on the JVM whenever its shape is certain:

* it matches a strict literal grammar (a dict whose values are scalars or flat
  lists, tuples and dicts of scalars, strings without escapes): the value is
  taken from the last top-level occurrence of the key;
* it matches the same grammar with any bare name allowed: a name other than
  ``True``, ``False`` or ``None`` makes it unreadable;
* it is that grammar with the top-level brace never closed (truncated text);
* its first character cannot start a dict.

Only the remaining bags (escapes, deeper nesting, unusual spacing) are handed,
one Arrow batch at a time, to a small pandas UDF running ``ast.literal_eval``.
All other rows pass null to that UDF, so its cost follows the odd rows only.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import LANGUAGE_KEY

_W = r"[ \t]*+"
_STRING = r"""'[^'\\\r\n]*+'|"[^"\\\r\n]*+\""""
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_CONSTANT = r"True|False|None"
_NAME = r"[A-Za-z_][A-Za-z0-9_]*+"


def _parts(atom: str) -> tuple[str, str]:
    """Regexes for one atom and for one value (an atom, or a flat list, tuple or dict of atoms)."""
    a = f"(?:{atom})"
    seq_tail = f"(?:,{_W}{a}{_W})*+(?:,{_W})?"
    lst = rf"\[{_W}(?:{a}{_W}{seq_tail})?\]"
    tup = rf"\({_W}(?:{a}{_W},{_W}(?:{a}{_W}{seq_tail})?)?\)"
    inner = rf"\{{{_W}(?:{a}{_W}:{_W}{a}{_W}(?:,{_W}{a}{_W}:{_W}{a}{_W})*+(?:,{_W})?)?\}}"
    return a, f"(?:{a}|{lst}|{tup}|{inner})"


def _grammar(atom: str) -> tuple[str, str, str]:
    """Regexes for a dict literal over ``atom``: whole bag, unclosed bag, one top-level pair."""
    a, value = _parts(atom)
    body = rf"\{{{_W}(?:{a}{_W}:{_W}{value}{_W}(?:,{_W}{a}{_W}:{_W}{value}{_W})*+(?:,{_W})?)?"
    return rf"^{body}\}}\z", rf"^{body}\z", f"({a}){_W}:{_W}({value})"


def keyed_dict_pattern(key: str) -> str:
    """A literal dict holding top-level ``key``; group 1 is the value of its last occurrence.

    Pairs with other keys are skipped possessively, which Java matches in a loop. A plain
    repetition of a group recurses for every pair and overflows the stack on large bags.
    """
    a, value = _parts(LITERAL_ATOM)
    k = rf"(?:'{re.escape(key)}'|\"{re.escape(key)}\"){_W}:"
    other = rf"(?!{k}){a}{_W}:{_W}{value}{_W}"
    skip = rf"(?:{other},{_W})*+"
    return rf"^\{{{_W}(?:{skip}{k}{_W}{value}{_W},{_W})*{skip}{k}{_W}({value}){_W}(?:,{_W}{other})*+(?:,{_W})?\}}\z"


LITERAL_ATOM = f"{_STRING}|{_NUMBER}|{_CONSTANT}"
LITERAL_DICT, _, LITERAL_PAIR = _grammar(LITERAL_ATOM)
NAMED_DICT, UNCLOSED_DICT, _ = _grammar(f"{_STRING}|{_NUMBER}|{_NAME}")
# First character after spaces that cannot begin a dict literal.
NOT_A_DICT = r"^[ \t]*+[^ \t\r\n\f\x0b({\\#]"


def _literal_reader(key: str):
    """A self-contained reader of one bag; shipped to executors by value, needing no package."""

    def read(text):
        import ast

        if not isinstance(text, str) or text == "":
            return ""
        try:
            parsed = ast.literal_eval(text)
        except Exception:
            return ""
        if not isinstance(parsed, dict) or key not in parsed:
            return ""
        value = parsed[key]
        if value is None:
            return None
        if isinstance(value, str) and value != "":
            return value
        return ""

    return read


def literal_property_value(text: str | None, key: str = LANGUAGE_KEY) -> str | None:
    """The rule for one bag, evaluated with ``ast.literal_eval``.

    Non-empty string value: kept as is; ``None``: null; any other value, a
    missing key, a non-dict or unreadable text: ``''``.
    """
    return _literal_reader(key)(text)


# Tags on the fallback's output: a value read in Python, or a None value.
_READ = "\u0001"
_NONE = "\u0002"


def _fallback_udf(key: str):
    read = _literal_reader(key)

    def tagged(b):
        if b is None:
            return None
        v = read(b)
        return _NONE if v is None else _READ + v

    @F.pandas_udf("string")
    def literal_property_fallback(bags: pd.Series) -> pd.Series:
        return bags.map(tagged)

    return literal_property_fallback


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and apply ``body`` to it (a single-element ``transform``)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _decode_value(v: Column) -> Column:
    """A captured value token: a string's text, null for ``None``, else ``''``."""
    return (
        F.when(v == "None", F.lit(None).cast("string"))
        .when(v.startswith("'") | v.startswith('"'), F.substring(v, F.lit(2), F.length(v) - 2))
        .otherwise(F.lit(""))
    )


def python_literal_property(bag: Column | str, key: str = LANGUAGE_KEY, fallback: bool = True) -> Column:
    """Value of top-level ``key`` in a Python-literal property bag.

    A non-empty string value is returned exactly as written; a ``None`` value
    gives null; any other value, a missing key, a non-dict, an empty, null,
    truncated or unreadable bag gives ``''``.  With repeated keys the last one
    counts.  With ``fallback=False`` bags outside the JVM grammar give ``''``
    instead of being evaluated in Python.
    """
    b = F.col(bag) if isinstance(bag, str) else bag
    captured = F.regexp_extract(b, keyed_dict_pattern(key), 1)
    fast = _let(captured, lambda v: F.when(v == "", F.lit("")).otherwise(_decode_value(v)))
    if not fallback:
        return fast
    decided = b.isNull() | (b == "") | b.rlike(NAMED_DICT) | b.rlike(UNCLOSED_DICT) | b.rlike(NOT_A_DICT)
    slow = _fallback_udf(key)(F.when(~decided, b))
    return (
        F.when(slow.isNull(), fast)
        .when(slow == _NONE, F.lit(None).cast("string"))
        .otherwise(F.substring(slow, F.lit(2), F.length(slow) - 1))
    )


def extract_audio_language(bag: Column | str, fallback: bool = True) -> Column:
    """The selected audio language of an event's property bag."""
    return python_literal_property(bag, LANGUAGE_KEY, fallback)
