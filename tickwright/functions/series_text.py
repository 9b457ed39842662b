"""Vendor bodies with a plain daily series, taken apart as text.

The series is nearly all of a body. Where each of its entries is a date with a bar of simple
texts, or null, one pattern recognises the whole series, and only the short rest of the body
goes through a JSON parser. Whatever is not that plain gives NULL and is left to Spark's parser.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickwright.schemas import BAR_FIELDS, SERIES

NAME = f'"{SERIES}"'
# Texts without colons and without a comma and blank at their end, so that blanks between
# members can be told from blanks inside texts.
TEXT = r'"[^"\\:}\x00-\x1f]*+(?<!, )"'
BAR = ", ?".join(f'"{re.escape(f)}": ?{TEXT}' for f in BAR_FIELDS)
ENTRY = rf'"[0-9-]{{10}}": ?(?:null|\{{{BAR}\}})'
PLAIN_SERIES = re.compile(rf"{re.escape(NAME)}: ?\{{((?:{ENTRY}, ?)*+{ENTRY})\}}")


def _short_whole_number(text: str) -> int:
    if len(text) > 18 or text == "-0":
        raise ValueError("not written the same way in canonical JSON")
    return int(text)


def _other_number(text: str) -> None:
    raise ValueError("not written the same way in canonical JSON")


DECODER = json.JSONDecoder(parse_int=_short_whole_number, parse_float=_other_number, parse_constant=_other_number)
ENCODER = json.JSONEncoder(ensure_ascii=False, separators=(",", ":"), sort_keys=True)


def canonical_text(body: str | None) -> str | None:
    """The body as canonical JSON (members sorted by name, no blanks), None unless its series is plain."""
    found = PLAIN_SERIES.search(body or "")
    if not found:
        return None
    rest = body[:found.start(1)] + body[found.end(1):]
    # Canonical JSON sorts names by UTF-16 code units, which is another order above U+FFFF.
    if "\\" in rest or rest.count(NAME) != 1 or max(rest) > "\uffff":
        return None
    try:
        header = ENCODER.encode(DECODER.decode(rest))
    except (ValueError, RecursionError):
        return None
    # With braces around null, every entry ends with one.
    series = found[1].replace('": ', '":').replace(', "', ',"').replace(":null", ":{null}")
    entries = sorted(series[:-1].split("},"))
    if len({entry[:12] for entry in entries}) < len(entries):
        return None
    written = ("},".join(entries) + "}").replace(":{null}", ":null")
    return header.replace(NAME + ":{}", f"{NAME}:{{{written}}}")


@F.arrow_udf(StringType())
def plain_canonical_text(bodies: pa.Array) -> pa.Array:
    """``canonical_text`` of each body."""
    return pa.array((canonical_text(body.as_py()) for body in bodies), pa.string())
