"""Strict JSON checks as JVM-side column expressions, built on Spark's variant type.

``from_json`` accepts records a strict reader must reject (numbers where strings are declared,
nulls, missing fields, trailing text), so records are parsed into a variant instead and every
field's JSON type is tested. ``try_parse_json`` rejects truncated text, duplicate keys and single
quotes, but ignores text after the first value. To require exactly one value, the text is parsed as
the first element of a two-element array whose second element is a fixed marker string: trailing
text either breaks the parse or changes the array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker that closes the wrapping array (a NUL character followed by a fixed label). Only a
# record that itself contains this exact string followed by the closing bracket could fake a match.
_END_MARKER = "\u0000wordsnap-end"
_END_MARKER_JSON = '"\\u0000wordsnap-end"'

# What Spark's JSON reader would accept though it is not JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: The fields of a JSON object, whatever their names and types.
FIELD_MAP = "map<string,variant>"

# Reasons a record is rejected, in the order they are tested.
MALFORMED = "malformed"
MISSING = "missing"
NULL = "null"
NOT_STRING = "not_string"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wrapped(text: Column | str) -> Column:
    """``text`` parsed as the first element of an array that ends with the marker; see ``unwrap``."""
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("\n," + _END_MARKER_JSON + "]")))


def unwrap(wrapped: Column, data_type: str = "variant") -> Column:
    """What ``parse_wrapped`` read, if that was exactly one value that ``data_type`` can hold, else null."""
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARKER)) & \
        F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(F.coalesce(whole, F.lit(False)), F.try_variant_get(wrapped, "$[0]", data_type))


def variant_kind(v: Column) -> Column:
    """Top-level JSON type of a variant: OBJECT, ARRAY, STRING, VOID (JSON null), a number type..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)


def parse_object(text: Column | str) -> Column:
    """Variant of ``text`` when it is exactly one JSON object, else null."""
    v = unwrap(parse_wrapped(text))
    return F.when(variant_kind(v) == "OBJECT", v)


def parse_array(text: Column | str) -> Column:
    """Elements of ``text`` as ``array<variant>`` when it is exactly one JSON array, else null.

    Each element becomes a variant of its own, so only an element is bound by the size limit of
    variants, not the file.
    """
    wrapped = F.from_json(F.concat(F.lit("["), _col(text), F.lit("\n,[" + _END_MARKER_JSON + "]]")), "array<array<variant>>",
                          _STRICT)
    marker = F.try_variant_get(F.get(F.get(wrapped, F.lit(1)), F.lit(0)), "$", "string")
    whole = (F.size(wrapped) == 2) & (marker == F.lit(_END_MARKER))
    return F.when(F.coalesce(whole, F.lit(False)), F.get(wrapped, F.lit(0)))


def as_map(obj: Column) -> Column:
    """A JSON object variant as ``FIELD_MAP``, for lookups of arbitrary key names; null if it is no object."""
    return F.try_variant_get(obj, "$", FIELD_MAP)


def field_kind(fields: Column, name: str) -> Column:
    """JSON type of one field of an object map: null when absent, VOID for JSON null."""
    return F.schema_of_variant(F.element_at(fields, F.lit(name)))


def field_string(fields: Column, name: str) -> Column:
    """The exact string value of one field, or null when it is absent or not a JSON string."""
    value = F.element_at(fields, F.lit(name))
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def reject_reason(bad: Column, fields: Column, names: Sequence[str]) -> Column:
    """Why a record fails the strict check, or null when it passes.

    ``bad`` is true when the text is not one JSON object; ``fields`` is the object as a map (see
    ``as_map``). Every name must be present (exact case) and hold a JSON string; extra keys are
    allowed. Reasons are tested in order: malformed, missing, null, not_string.
    """
    kinds = [field_kind(fields, n) for n in names]

    def any_of(conds: list[Column]) -> Column:
        return F.greatest(*conds) if len(conds) > 1 else conds[0]

    return (F.when(bad, F.lit(MALFORMED))
            .when(any_of([k.isNull() for k in kinds]), F.lit(MISSING))
            .when(any_of([k == "VOID" for k in kinds]), F.lit(NULL))
            .when(any_of([k != "STRING" for k in kinds]), F.lit(NOT_STRING)))
