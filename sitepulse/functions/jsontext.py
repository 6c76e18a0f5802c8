"""Deeply nested JSON texts in Python, with numbers as they were written."""

from __future__ import annotations

import json
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALARS = {None: "null", True: "true", False: "false"}


class Number(str):
    """A JSON number in its written form."""


def _refuse(word: str):
    raise ValueError(f"{word} is not JSON")


def parse(text: str):
    """The value of a JSON text; ValueError if it is not valid.

    Python's parser ends at some thousands of nested levels, which depends on
    the stack of the process; a text beyond that is a ValueError too.
    """
    try:
        return json.loads(text, parse_int=Number, parse_float=Number, parse_constant=_refuse)
    except RecursionError as deep:
        raise ValueError("nested too deeply to parse") from deep


def scalar(value) -> str:
    """A value that is neither object nor list, as JSON text."""
    if isinstance(value, Number):
        return str(value)
    return json.dumps(value, ensure_ascii=False) if isinstance(value, str) else _SCALARS[value]


def compact(value, without: Collection[str] = ()) -> str:
    """``value`` as JSON text without white space and without the object keys in ``without``."""
    out, ahead = [], [("", value)]  # what comes next, last first: a text, and a value behind it unless it is a closing bracket
    while ahead:
        before, *rest = ahead.pop()
        out.append(before)
        for x in rest:
            if isinstance(x, dict):
                inner, brackets = [(f"{scalar(k)}:", v) for k, v in x.items() if k not in without], "{}"
            elif isinstance(x, list):
                inner, brackets = [("", v) for v in x], "[]"
            else:
                out.append(scalar(x))
                continue
            out.append(brackets[0])
            ahead.append((brackets[1],))
            ahead.extend((f",{name}" if n else name, v) for n, (name, v) in reversed([*enumerate(inner)]))
    return "".join(out)


def without_keys(text: Column, keys: Collection[str]) -> Column:
    """A JSON text without the named object keys, however deep they lie."""

    @F.arrow_udf("string")
    def strip(texts: pa.Array) -> pa.Array:
        return pa.array((compact(parse(t.as_py()), keys) if t.is_valid else None for t in texts), pa.string())

    return strip(text)
