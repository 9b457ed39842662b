"""JSON canonical form and content hashing.

A payload's content hash must not depend on white space or on the order of object
members, but must see every difference in string contents, array order and case. Spark's
VARIANT type gives exactly that canonical text: ``parse_json`` stores object members
sorted by name and ``to_json`` prints them without white space, with escapes decoded.

A member name repeated in one object is read the way common JSON parsers read it: the
last occurrence wins. Spark applies that only with ``spark.sql.variant.allowDuplicateKeys``.
The setting is read whenever a plan that parses JSON is analysed, and Spark re-analyses
parts of a plan later (a DataFrame joined with itself, for one), so the library switches
it on for the whole session and leaves it on: every branch of every plan then reads a
body the same way and gets the same hash.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def use_last_wins_members(spark: SparkSession) -> None:
    """Read repeated member names last-wins in this session (the setting stays on)."""
    if spark.conf.get(DUPLICATE_KEYS_CONF) != "true":
        spark.conf.set(DUPLICATE_KEYS_CONF, "true")


@contextmanager
def last_wins_members(spark: SparkSession):
    """Build JSON-parsing DataFrames with last-wins members; the setting is left on afterwards."""
    use_last_wins_members(spark)
    yield


def looks_like_object(text: Column) -> Column:
    """The text's first non-blank character opens a JSON object."""
    return text.rlike(r"^\s*\{")


def parsed_json(text: Column) -> Column:
    """The text as a VARIANT, NULL unless the whole text is one JSON value.

    The parser ignores whatever follows the first value. Inside brackets that text is an
    error, or a second element. Only a text that closes the bracket itself could still slip
    through, so one with a ``]`` must parse as an object member too.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    whole = F.try_variant_get(listed, "$[1]", "variant").isNull() & (~F.contains(text, F.lit("]")) | member.isNotNull())
    return F.when(whole, F.try_variant_get(listed, "$[0]", "variant"))


def canonical_json(text: Column) -> Column:
    """Canonical text of a JSON body (sorted members, no white space), NULL if it does not parse.

    Sessions that use it must read members last-wins (``use_last_wins_members``).
    """
    return F.to_json(parsed_json(text))


# One token of a JSON text: a string, a number, or what lies between.
TOKEN = r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.]*+(?:[eE][+-]?[0-9]++)?|[^"0-9-]++|-'
# A number that VARIANT does not keep as it is: one with an exponent, or of more than 38 digits.
ODD_NUMBER = r"(?:^|[:,\[\s-])[0-9](?:[0-9.]{38}|[0-9.]*[eE][0-9+-])"


def _plain_number(token: Column) -> Column:
    """A number without exponent and closing zeros, where it fits 38 digits."""
    exact = token.try_cast("decimal(38,12)").cast("string")
    plain = F.regexp_replace(F.when(exact.cast("double") == token.try_cast("double"), exact).otherwise(token), r"(\.[0-9]*?)0+\z", "$1")
    return F.regexp_replace(plain, r"\.\z", "")


def hash_of(canonical: Column, text: Column) -> Column:
    """SHA-256 of a canonical text, or of the raw text when that is NULL.

    VARIANT prints a number with an exponent in another way than the same number without one,
    and rounds numbers of more than 38 digits. In the few texts that hold such numbers, the
    former are rewritten, and the digits of the latter are hashed as well, in an order that does
    not depend on where they stand.
    """
    tokens = F.regexp_extract_all(canonical, F.lit(TOKEN), F.lit(0))
    rewritten = F.array_join(F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9]"), _plain_number(t)).otherwise(t)), "")
    digits = F.filter(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), lambda t: t.rlike(r"^-?[0-9.]{39}"))
    odd = F.concat(rewritten, F.array_join(F.array_sort(digits), " "))
    return F.sha2(F.coalesce(F.when(text.rlike(ODD_NUMBER), odd).otherwise(canonical), text), 256)


def content_hash(text: Column) -> Column:
    """Lower-case hex SHA-256 of the canonical text, or of the raw text when it is not JSON.

    A body that is not JSON never shares a hash with one that is: a canonical text is
    itself valid JSON, so it cannot equal the raw text of an unparseable body.
    """
    return hash_of(canonical_json(text), text)
