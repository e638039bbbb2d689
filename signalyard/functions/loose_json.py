"""Parsing of JSON whose field types vary between producers.

Documents are parsed against an explicit schema. Fields with mixed types are declared as ``VARIANT`` and extracted
with the functions below, which return null for values they cannot convert.
"""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

SIGNED_DIGITS = r"\A[+-]?\d++\z"
DIGITS = r"\A\d++\z"
PLAIN_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"

# Match the next number or the next non-key string. Group 1 captures the preceding text and group 2 the value.
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_REST})*+)(-?\d[\d.eE+-]*+)'
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_REST}\s*+:)*+)"({_STRING_REST})'

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"
# The field name is randomized on every run so that producers cannot inject the sentinel into a document.
_END_SENTINEL_FIELD = StructField(f"_end_{secrets.token_hex(8)}", BooleanType())


def with_json_object(
    df: DataFrame, json_expr: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``json_expr`` into the struct column ``output_col``; null unless the input is exactly one JSON object.

    ``schema`` supports structs, doubles, booleans, variants (for scalars) and strings (which accept any value as
    text). A type mismatch in one field does not affect the others. For duplicate keys, the last value is used.

    ``from_json`` stops after the first value and would accept trailing garbage, so the input is wrapped in an array
    ending in a sentinel that the parser must reach. The few documents that fail the typed parse get a syntax-only
    check and then a slower fallback parse. The enclosing generator prevents downstream filters from reparsing.
    """
    schema_with_sentinel = StructType([*schema, _END_SENTINEL_FIELD])
    wrapped_json = f"""concat('{{"items":[', {json_expr}, ',{{"{_END_SENTINEL_FIELD.name}":true}}]}}')"""

    def parse(item_schema: StructType) -> str:
        return f"array(from_json({wrapped_json}, 'items ARRAY<{_type_sql(item_schema)}>, fault STRING', {_STRICT_JSON_OPTIONS}))"

    def is_valid(parsed: str) -> str:
        return f"{parsed}.fault IS NULL AND size({parsed}.items) = 2 AND get({parsed}.items, 1).{_END_SENTINEL_FIELD.name}"

    document_expr = f"""transform({parse(schema_with_sentinel)}, typed -> CASE
        WHEN {is_valid("typed")} THEN get(typed.items, 0)
        WHEN exists({parse(StructType([_END_SENTINEL_FIELD]))}, skimmed -> {is_valid("skimmed")})
            THEN {_parse_tagged_value(_quote_numbers(_tag_strings(json_expr)), json_expr, schema_with_sentinel)}
    END)"""
    return df.selectExpr("*", f"explode_outer({document_expr}) AS {output_col}")


def _type_sql(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return f"STRUCT<{', '.join(f'`{field.name}`: {_type_sql(field.dataType)}' for field in data_type)}>"
    return data_type.simpleString()


def _quote_numbers(json_expr: str) -> str:
    """Quote every number in valid JSON so that parsing preserves its original formatting."""
    return f"""regexp_replace({json_expr}, r'{_NEXT_NUMBER}', '$1"$2"')"""


def _tag_strings(json_expr: str) -> str:
    """Prefix every string value in valid JSON with "s" so it stays identifiable when all values are read as text."""
    return f"""regexp_replace({json_expr}, r'{_NEXT_STRING_VALUE}', '$1"s$2')"""


def _parse_tagged_value(tagged: str, untagged: str, data_type: DataType) -> str:
    """Parse a value from its tagged text. Objects are parsed as strings one level at a time, which cannot fail."""
    match data_type:
        case StructType():
            string_schema = _type_sql(
                StructType(
                    [StructField(field.name, StringType()) for field in data_type]
                )
            )
            struct_args = []
            for field in data_type:
                field_exprs = (
                    f"{parent}.`{field.name}`"
                    for parent in ("part", f"from_json({untagged}, '{string_schema}')")
                )
                struct_args.append(
                    f"'{field.name}', {_parse_tagged_value(*field_exprs, field.dataType)}"
                )
            struct_expr = f"transform(array(from_json({tagged}, '{string_schema}')), part -> named_struct({', '.join(struct_args)}))[0]"
            return rf"IF({tagged} RLIKE r'\A\s*\{{', {struct_expr}, NULL)"
        case DoubleType():
            return f"try_cast({tagged} AS DOUBLE)"
        case BooleanType():
            return f"{tagged} = 'true'"
        case StringType():
            return untagged
        case _:
            scalar_expr = (
                f"try_parse_json(IF(left({tagged}, 1) IN ('{{', '['), '[]', {tagged}))"
            )
            return f"IF(startswith({tagged}, 's'), CAST(substr({tagged}, 2) AS VARIANT), {scalar_expr})"


def coalesce_json(*values: str) -> str:
    """Return the first value that is neither missing nor JSON null, even if it cannot be converted."""
    branches = " ".join(
        f"WHEN {value} IS NOT NULL AND NOT is_variant_null({value}) THEN {value}"
        for value in values
    )
    return f"CASE {branches} END"


def string_of(value: str) -> str:
    """Extract a JSON string. Only strings cast to binary, so one cast both checks the type and extracts the value."""
    return f"CAST(try_variant_get({value}, '$', 'binary') AS STRING)"


def as_number(value: str, sql_type: str = "DOUBLE") -> str:
    """Cast a JSON number to ``sql_type``. Integer types truncate the fraction and return null on overflow."""
    is_numeric = f"{string_of(value)} IS NULL AND CAST({value} AS STRING) NOT IN ('true', 'false')"
    return f"IF({is_numeric}, try_variant_get({value}, '$', '{sql_type}'), NULL)"


def is_true(value: str) -> str:
    """Check whether the value is JSON ``true``. The result is never null."""
    return f"(CAST({value} AS STRING) <=> 'true' AND {string_of(value)} IS NULL)"


def coerce_to_long(value: str, pattern: str = SIGNED_DIGITS) -> str:
    """Cast a number, or a string matching ``pattern``, to a 64-bit integer. Fractional numbers are truncated."""
    return _coerce_numeric(value, pattern, "BIGINT")


def coerce_to_double(value: str) -> str:
    """Cast a number or a plain decimal string to a double."""
    return _coerce_numeric(value, PLAIN_DECIMAL, "DOUBLE")


def _coerce_numeric(value: str, pattern: str, sql_type: str) -> str:
    """Cast inside a SQL lambda to bypass codegen; the generated code would otherwise be too large to JIT-compile."""
    is_castable = f"coalesce({string_of('given')} RLIKE r'{pattern}', CAST(given AS STRING) NOT IN ('true', 'false'))"
    cast_expr = f"transform(array({value}), given -> IF({is_castable}, try_variant_get(given, '$', '{sql_type}'), NULL))[0]"
    return f"IF({value} IS NULL, NULL, {cast_expr})"


def string_or_integer_text(value: str) -> str:
    """Extract a JSON string, or an integer literal (no fraction or exponent), as text."""
    return f"coalesce({string_of(value)}, IF(schema_of_variant({value}) = 'BIGINT', CAST({value} AS STRING), NULL))"


def scalar_text(parsed: str, json_expr: str, *path: str) -> str:
    """Extract the scalar at ``path`` of a parsed document as text, preserving numbers and booleans verbatim.

    Parsing normalises numbers such as ``1.50``, ``1e3`` and ``-0``. Only in those cases is ``json_expr`` reparsed,
    with all numbers quoted.
    """
    value = ".".join((parsed, *path))
    string_schema = "STRING"
    for field_name in reversed(path):
        string_schema = f"STRUCT<{field_name}: {string_schema}>"
    return f"""coalesce({string_of(value)}, CASE
        WHEN schema_of_variant({value}) IN ('BIGINT', 'BOOLEAN') AND CAST({value} AS STRING) != '0'
            THEN CAST({value} AS STRING)
        WHEN try_variant_get({value}, '$', 'double') IS NOT NULL
            THEN from_json({_quote_numbers(json_expr)}, '{string_schema}').{".".join(path)}
    END)"""
