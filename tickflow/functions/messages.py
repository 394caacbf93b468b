"""Column expressions for JSON trade messages.

A trade message is a JSON object ``{"type": "trade", "data": [{s, p, v, t, c}]}``.
Messages are parsed once into Spark's VARIANT type, which keeps the exact JSON
type of every member (a missing member is SQL NULL, a JSON ``null`` is a
variant null), so the lenient and strict trade rules below are plain built-in
expressions evaluated inside whole-stage code generation - no Python per row.

Lenient ("compat") rules, as the feed consumer has always applied them:

* a message yields trades only when it is one JSON object whose ``type`` is the
  string ``trade`` and whose ``data`` is an array;
* elements are taken in order and the first element that is not an object or
  lacks any of ``s``, ``p``, ``v``, ``t`` ends the message (earlier ones kept);
* ``s`` is taken as text (JSON null gives the text ``null``); ``p`` and ``v``
  are numbers, numeric text is parsed, ``true`` is 1 and anything else 0;
  ``t`` is truncated toward zero with the same coercions.

Strict rules check each element alone and drop it when a field is missing,
null or of the wrong JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of a trade element; every other member (such as the conditions array c) is ignored.
ELEMENT_STRUCT = "struct<s variant, p variant, v variant, t variant>"

# Kinds of JSON numbers as schema_of_variant names them (decimals appear as DECIMAL(p,s)).
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
NUMBER_KINDS = INTEGER_KINDS + ("DOUBLE", "FLOAT")


def decode_utf8(binary: Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD, null stays null."""
    return F.call_function("make_valid_utf8", binary.cast("string"))


def once(value: Column) -> Column:
    """A generator that gives ``value`` in one row.

    Spark copies a column's expression into every filter and projection that uses it, so a message would
    be parsed for each; it never copies across a generator.
    """
    return F.explode(F.array(value))


def parse_json(text: Column) -> Column:
    """Text to VARIANT, null for anything that is not valid JSON."""
    return F.call_function("try_parse_json", text)


def json_kind(v: Column) -> Column:
    """JSON type name of a VARIANT value: string, number, boolean, null, array or object."""
    kind = F.call_function("schema_of_variant", v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.call_function("is_variant_null", v), F.lit("null"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def message_type(msg: Column) -> Column:
    """The ``type`` member when it is a JSON string, else null."""
    member = F.call_function("try_variant_get", msg, F.lit("$.type"), F.lit("variant"))
    return F.when(
        F.call_function("schema_of_variant", member) == "STRING",
        F.call_function("try_variant_get", member, F.lit("$"), F.lit("string")),
    )


def as_object(msg: Column) -> Column:
    """A VARIANT object as map<string, variant>; null for any other JSON value."""
    return F.call_function("try_variant_get", msg, F.lit("$"), F.lit("map<string,variant>"))


def data_array(msg: Column) -> Column:
    """The ``data`` member as array<variant> when it is a JSON array, else null."""
    return F.call_function("try_variant_get", msg, F.lit("$.data"), F.lit("array<variant>"))


def element_structs(data: Column) -> Column:
    """Each element as struct<s, p, v, t> of VARIANT; null for non-object elements."""
    return F.transform(
        data,
        lambda e: F.call_function("try_variant_get", e, F.lit("$"), F.lit(ELEMENT_STRUCT)),
    )


def compat_prefix(elements: Column) -> Column:
    """The elements before the first one that is not an object or lacks s, p, v or t."""
    bad = F.transform(
        elements,
        lambda x: x.isNull() | x["s"].isNull() | x["p"].isNull() | x["v"].isNull() | x["t"].isNull(),
    )
    first_bad = F.array_position(bad, True)
    return F.when(first_bad == 0, elements).otherwise(F.slice(elements, 1, first_bad - 1))


def compat_symbol(s: Column) -> Column:
    """``s`` read as text: JSON null gives 'null', containers give ''."""
    kind = F.call_function("schema_of_variant", s)
    return (
        F.when(F.call_function("is_variant_null", s), F.lit("null"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        .otherwise(F.call_function("try_variant_get", s, F.lit("$"), F.lit("string")))
    )


def compat_double(x: Column) -> Column:
    """A number, numeric text or boolean as double; anything else 0."""
    return F.coalesce(F.call_function("try_variant_get", x, F.lit("$"), F.lit("double")), F.lit(0.0))


def compat_long(x: Column) -> Column:
    """A number or numeric text truncated toward zero; ``true`` 1; anything else 0."""
    as_long = F.call_function("try_variant_get", x, F.lit("$"), F.lit("bigint"))
    via_double = F.call_function(
        "try_variant_get", x, F.lit("$"), F.lit("double")
    ).try_cast("bigint")
    return F.coalesce(as_long, via_double, F.lit(0).cast("bigint"))


# Text accepted as a decimal number / an integer by the strict rules.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"


def _kind(x: Column) -> Column:
    return F.call_function("schema_of_variant", x)


def _text(x: Column) -> Column:
    return F.call_function("try_variant_get", x, F.lit("$"), F.lit("string"))


def strict_fields_ok(
    s: Column, p: Column, v: Column, t: Column, ks: Column, kp: Column, kv: Column, kt: Column
) -> Column:
    """The strict rule given each field and its JSON kind (as ``schema_of_variant`` names it)."""

    def decimal_ok(x: Column, kind: Column) -> Column:
        numeric = kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL")
        text = (kind == "STRING") & _text(x).rlike(DECIMAL_TEXT)
        return F.coalesce(numeric | text, F.lit(False))

    t_ok = (
        kt.isin(*INTEGER_KINDS)
        | kt.rlike(r"^DECIMAL\([0-9]+,0\)$")
        | ((kt == "STRING") & _text(t).rlike(INTEGER_TEXT))
    ) & compat_long_exact(t).isNotNull()
    return F.coalesce((ks == "STRING") & decimal_ok(p, kp) & decimal_ok(v, kv) & t_ok, F.lit(False))


def strict_element_ok(s: Column, p: Column, v: Column, t: Column) -> Column:
    """True when every field of an element has an acceptable JSON type."""
    return strict_fields_ok(s, p, v, t, _kind(s), _kind(p), _kind(v), _kind(t))


def with_kinds(el: Column) -> Column:
    """An element struct together with the JSON kind of each field, computed once.

    Inside higher-order functions Spark does not share repeated
    subexpressions, so the kinds are computed up front and reused.
    """
    return F.struct(
        el.alias("e"),
        _kind(el["s"]).alias("ks"),
        _kind(el["p"]).alias("kp"),
        _kind(el["v"]).alias("kv"),
        _kind(el["t"]).alias("kt"),
    )


def strict_struct_ok(y: Column) -> Column:
    """The strict rule over a struct made by :func:`with_kinds`; false for a non-object element."""
    e = y["e"]
    return e.isNotNull() & strict_fields_ok(e["s"], e["p"], e["v"], e["t"], y["ks"], y["kp"], y["kv"], y["kt"])


def compat_long_exact(x: Column) -> Column:
    """An integer number or integer text as bigint, null when it does not fit."""
    return F.coalesce(
        F.call_function("try_variant_get", x, F.lit("$"), F.lit("bigint")),
        F.trim(_text(x)).try_cast("bigint"),
    )


def encode_trade_message(trades: Column) -> Column:
    """JSON text of a trade message from an array of struct(symbol, price, volume, trade_ms)."""
    data = F.transform(
        trades,
        lambda x: F.struct(
            x["symbol"].alias("s"),
            x["price"].alias("p"),
            x["volume"].alias("v"),
            x["trade_ms"].alias("t"),
        ),
    )
    return F.to_json(F.struct(F.lit("trade").alias("type"), data.alias("data")))


def readable_elements(data: Column) -> Column:
    """The elements that the strict rules keep, with their fields as they were sent."""
    kept = F.filter(F.transform(element_structs(data), with_kinds), strict_struct_ok)
    return F.transform(kept, lambda y: y["e"])
