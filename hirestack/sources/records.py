"""JSON record batches: one JSON object per row, keys bound to columns by name.

Records are parsed once, JVM-side, into ``map<string, variant>``: the map tells an absent key from
a key holding JSON ``null``, and each variant keeps its JSON type (string, integer, decimal,
boolean, object ...), so conversion rules can depend on what the sender actually wrote. Nothing
is inferred from the batch: every value is converted by the declared type of its field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Only JSON proper: no single quotes, no NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _last_values(fields: Column) -> Column:
    """``fields`` with the last value of each key, should a record repeat one."""
    keys = F.map_keys(fields)
    last = F.filter(F.map_entries(fields), lambda entry, i:
                    F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - i)
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), fields).otherwise(F.map_from_entries(last))


def _object(record: Column, value_type: str) -> Column:
    """The map that ``record`` holds, or NULL unless it is exactly one JSON object.

    The text is parsed as the only element of an array: whatever follows the object is then a
    second element or an error, where a parser for a single value would ignore it. Only a text
    with a closing bracket could end that array early; it must also parse as a field of an object,
    which no bracket ends.
    """
    elements = F.from_json(F.concat(F.lit("["), record, F.lit("]")),
                           f"array<map<string,{value_type}>>", STRICT)
    field = F.from_json(F.concat(F.lit('{"field":'), record, F.lit("}")),
                        "struct<field:map<string,string>>", STRICT)["field"]
    exact = ~F.contains(record, F.lit("]")) | field.isNotNull()
    return F.get(F.transform(F.array(elements), lambda found: F.when(
        (F.size(found) == 1) & exact, _last_values(F.get(found, F.lit(0))))), F.lit(0))


def fields_as_text(record: Column | str) -> Column:
    """``map<string,string>`` of a JSON object's top-level keys; NULL if not a JSON object.

    Strings give their unescaped text, numbers and booleans their JSON text, nested values
    their JSON text, and ``null`` a NULL value under a present key. Of a repeated key the last
    value counts. Fractional numbers may have
    lost digits; see :func:`plain_numbers`.
    """
    return _object(_col(record), "string")


# What the JSON reader prints for a fractional number, which it holds as a double.
_FRACTION = r"^-?[0-9]+[.][0-9]+(E-?[0-9]+)?\z"


def plain_numbers(texts: Column | str, record: Column | str) -> Column:
    """``texts`` (from :func:`fields_as_text`) with all digits of fractional numbers, in plain form.

    The exact digits come from a variant parse of ``record``, which keeps decimals exactly; it
    runs only for the rare rows that hold such a number.
    """
    t, r = _col(texts), _col(record)
    values = _object(r, "variant")

    def plain(key: Column, text: Column) -> Column:
        value = F.try_element_at(values, key)
        exact = F.try_variant_get(value, "$", "string")
        exact = F.when(exact.contains("."), exact).otherwise(F.concat(exact, F.lit(".0")))
        is_decimal = F.schema_of_variant(value).startswith("DECIMAL")
        return F.when(text.rlike(_FRACTION) & is_decimal, exact).otherwise(text)

    needs_fix = F.exists(F.map_values(t), lambda v: v.rlike(_FRACTION))
    return F.when(needs_fix, F.transform_values(t, plain)).otherwise(t)


def fields_as_variants(record: Column | str) -> Column:
    """``map<string,variant>`` of a JSON object's top-level keys; NULL if not a JSON object."""
    return _object(_col(record), "variant")


def value_text(value: Column) -> Column:
    """A variant as text: a string's content, otherwise its JSON text."""
    return F.try_variant_get(value, "$", "string")


# The same shapes as in hirestack.functions.parsing, written without backslashes so that they
# can be embedded in SQL string literals unchanged; (?!.) is the very end of the text.
_INT_SHAPE = "(?s)^-?[0-9]+(?!.)"
_TS_SHAPE = "(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?!.)"
_NUMBER_SHAPE = "(?s)^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?(?!.)"
_DATE_SHAPE = "(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(?!.)"


def convert_sql(value: str, dtype: T.DataType) -> str:
    """SQL for converting a present, non-null JSON value (a variant expression) to ``dtype``.

    NULL if the value does not convert:

    * int: a JSON integer or a digit string within 32 bits ("abc", 3000000000, 1.9, true fail)
    * timestamp: a string exactly ``yyyy-MM-dd HH:mm:ss`` naming a real UTC time
    * string: a JSON string
    * decimal: a number or numeric string that fits after rounding half up

    Written as SQL text so that a whole record check is one expression for the JVM to build.
    """
    jtype = f"schema_of_variant({value})"
    text = f"try_variant_get({value}, '$', 'string')"
    is_string = f"{jtype} = 'STRING'"
    is_number = f"{jtype} RLIKE '^(BIGINT|DECIMAL|DOUBLE|FLOAT)'"
    name = dtype.simpleString()
    if isinstance(dtype, T.StringType):
        return f"CASE WHEN {is_string} THEN {text} END"
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return (f"CASE WHEN {jtype} = 'BIGINT' THEN try_variant_get({value}, '$', '{name}') "
                f"WHEN {is_string} AND {text} RLIKE '{_INT_SHAPE}' "
                f"THEN try_cast({text} AS {name}) END")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        parsed = f"try_cast(concat({text}, 'Z') AS timestamp)"
        if isinstance(dtype, T.TimestampNTZType):
            parsed = f"try_cast({parsed} AS {name})"
        return f"CASE WHEN {is_string} AND {text} RLIKE '{_TS_SHAPE}' THEN {parsed} END"
    if isinstance(dtype, T.DecimalType):
        return (f"CASE WHEN ({is_number} OR {is_string}) AND {text} RLIKE '{_NUMBER_SHAPE}' "
                f"THEN try_cast({text} AS {name}) END")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return (f"CASE WHEN ({is_number} OR {is_string}) AND {text} RLIKE '{_NUMBER_SHAPE}' "
                f"THEN try_cast({text} AS {name}) END")
    if isinstance(dtype, T.BooleanType):
        return f"CASE WHEN {jtype} = 'BOOLEAN' THEN try_variant_get({value}, '$', 'boolean') END"
    if isinstance(dtype, T.DateType):
        return (f"CASE WHEN {is_string} AND {text} RLIKE '{_DATE_SHAPE}' "
                f"THEN try_cast({text} AS date) END")
    return f"try_variant_get({value}, '$', '{name}')"
