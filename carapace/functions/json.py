"""Semi-structured JSON: bodies as arrays of records, single members and text.

Record arrays with known members are read straight into structs of strings.
Where a value's JSON type matters (a string told apart from a number), bodies are
parsed into Spark's VARIANT.  A body that does not parse (truncated text, an HTML
error page, NULL) yields NULL and never fails a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number, and what may follow it inside an object.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?=\s*[,}])"

# Spark's JSON functions accept more than JSON unless told otherwise.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _c(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _bracketed(text: Column) -> Column:
    # Parsers stop after the first value and ignore what follows.  Inside
    # brackets, following bytes are an error or make a second element.
    return F.concat(F.lit("["), text, F.lit("]"))


def record_array(body: Column | str, members: Sequence[str]) -> Column:
    """The records of a body that is a whole JSON array, else NULL.

    Each element becomes a struct of ``members`` as text: a string's value, a
    number or boolean as written (``4.50`` stays ``4.50``), NULL for null or an
    absent member.  The last of repeated members counts.  An element that is not an
    object is NULL.  ``members`` are plain names without quotes or escapes.
    """
    # Numbers of these members are quoted first, since the parser would write them
    # anew.  An unescaped quote always delimits a string in JSON, so the pattern
    # can't match inside a value.
    named = "|".join(members)
    text = F.regexp_replace(_c(body), rf'(?<!\\)"({named})"(\s*:\s*)({_NUMBER})', '"$1"$2"$3"')
    fields = ", ".join(f"`{m}`: string" for m in members)
    arrays = F.from_json(_bracketed(text), f"array<array<struct<{fields}>>>", _STRICT)
    records = F.when(F.size(arrays) == 1, F.get(arrays, 0))

    # That parser also gives up an array with elements other than objects; only
    # such and damaged bodies are parsed again.
    def members_of(element: Column) -> Column:
        texts = F.struct(*[member_text(element, m).alias(m) for m in members])
        return F.when(is_object(element), texts)

    return F.coalesce(records, F.transform(parse_json_array(text), members_of))


def parse_json_array(body: Column | str) -> Column:
    """``array<variant>`` of a body that is a whole JSON array, else NULL.

    Bytes after a complete array also count as damage.
    """
    values = F.try_variant_get(F.try_parse_json(_bracketed(_c(body))), "$", "array<variant>")
    return F.when(F.size(values) == 1, F.try_variant_get(F.get(values, 0), "$", "array<variant>"))


def parse_json_object(body: Column | str) -> Column:
    """VARIANT of a body that is a whole JSON object, else NULL."""
    text = F.ltrim(_c(body), F.lit(" \t\r\n"))
    values = F.when(text.startswith("{"), F.try_parse_json(_bracketed(text)))
    alone = F.try_variant_get(values, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(values, "$[0]", "variant"))


def object_array_member(obj: Column | str, member: str) -> Column:
    """Elements of an array member of a parsed object; absent or null gives []."""
    values = F.try_variant_get(_c(obj), f"$.{member}", "array<variant>")
    return F.when(_c(obj).isNotNull(), F.coalesce(values, F.array().cast("array<variant>")))


def is_object(value: Column | str) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.schema_of_variant(_c(value)).startswith("OBJECT")


def member_text(value: Column | str, member: str) -> Column:
    """Text of an object member: a string's value, a number's or boolean's text.

    JSON null and an absent member give NULL; nested values give their JSON.
    """
    return F.try_variant_get(_c(value), f"$.{member}", "string")


def member_string(value: Column | str, member: str) -> Column:
    """The member's value only when it is a JSON string, else NULL."""
    raw = F.variant_get(_c(value), f"$.{member}", "variant")
    return F.when(F.schema_of_variant(raw) == F.lit("STRING"), F.try_variant_get(raw, "$", "string"))


def to_json_text(value: Column | str) -> Column:
    """Compact JSON text of a VARIANT."""
    return F.to_json(_c(value))


# A number as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def text_to_double(text: Column | str) -> Column:
    """Double spelled by ``text`` after trimming white space, else NULL."""
    trimmed = F.regexp_replace(_c(text), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(NUMBER_TEXT), trimmed.try_cast("double"))
