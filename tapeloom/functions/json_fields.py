"""Lossless JSON serialization and strict, typed JSON parsing that run entirely in the JVM.

``from_json`` is fast, but it coerces numbers to strings, ignores text after the closing brace and
cannot report which field was invalid. It is therefore used only as a fast path for documents that
pass a regex check: flat objects whose known fields have the expected JSON type. All other documents
are parsed as variants, which preserve each value's type but take about twice as long.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.schemas import LEVELS_TYPE, Schema, to_ddl

DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d(?::?\d\d)?)"
)

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_FINITE_NUMBER_PATTERN = r"-?\d{1,99}+(?:\.\d++)?(?:[eE][+-]?\d\d?)?"

_LEVEL_ENTRY_SCHEMA = {"price": "double", "amount": "double"}

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def serialize_json_object(struct: Column | str) -> Column:
    """Serialize a struct to JSON, preserving the null fields and microseconds that Spark drops by default."""
    return F.to_json(struct, _LOSSLESS_JSON_OPTIONS)


def parse_json_object(
    json_col: str, schema: Schema, *, quoted_numbers: bool = False
) -> Column:
    """Parse JSON into a struct matching ``schema``, or null unless the input is exactly one JSON object.

    Field names are case-sensitive, unknown fields are ignored and missing fields are null. A field
    with a JSON type mismatch is also null, and its name is listed in the struct's ``misfits`` array.
    Timestamps must be ISO-8601 with a time zone. With ``quoted_numbers``, doubles may be decimal strings.
    """
    fast_parse_sql = _build_fast_parse_sql(json_col, schema, quoted_numbers)
    return F.expr(
        f"coalesce({fast_parse_sql}, {_build_variant_parse_sql(json_col, schema, quoted_numbers)})"
    )


def field_names(json_col: str) -> Column:
    """Return the top-level field names, or null unless the input is exactly one JSON object."""
    return F.expr(
        _bind_json_object(json_col, "map_keys(cast(document as map<string, variant>))")
    )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _build_fast_parse_sql(json_col: str, schema: Schema, quoted_numbers: bool) -> str:
    """Build SQL for the ``from_json`` fast path, which yields null if the regex check or parsing fails."""
    matches_pattern = rf"{json_col} rlike r'^\s*+{_build_object_pattern(schema, quoted_numbers)}[ \t\r\n]*+\z'"
    schema_ddl = (
        to_ddl(schema).replace("double", "string") if quoted_numbers else to_ddl(schema)
    )
    options = "map('columnNameOfCorruptRecord', '_error', 'allowSingleQuotes', 'false')"
    parsed = f"from_json({json_col}, '{schema_ddl}, _error string', {options})"
    fields = ", ".join(
        f"cast(plain.{name} as {dtype}) as {name}" for name, dtype in schema.items()
    )
    result = f"if(plain._error is null, struct({fields}, cast(array() as array<string>) as misfits), null)"
    return f"if({matches_pattern}, {_let('plain', parsed, result)}, null)"


def _build_object_pattern(schema: Schema, quoted_numbers: bool) -> str:
    """Build a regex for an object whose known fields match the schema and whose unknown fields are scalars.

    Only structure and types are checked here; the parser catches other errors. Unbounded quantifiers are
    possessive, so matching takes linear time and constant stack space regardless of input length.
    """
    members = []
    for dtype in dict.fromkeys(schema.values()):
        names = "|".join(name for name in schema if schema[name] == dtype)
        members.append(
            f'(?:{names})": ?(?:{_build_value_pattern(dtype, quoted_numbers)}|null)'
        )
    unknown_name = rf'(?!(?:{"|".join(schema)})")[^"\\]*+'
    members.append(
        f'{unknown_name}": ?(?:{_STRING_PATTERN}|{_FINITE_NUMBER_PATTERN}|true|false|null)'
    )
    return rf'\{{(?:[\s,]*+"(?:{"|".join(members)}))*+\s*+\}}'


def _build_value_pattern(dtype: str, quoted_numbers: bool) -> str:
    if dtype == LEVELS_TYPE:
        return rf"\[(?:[\s,]*+(?:{_build_object_pattern(_LEVEL_ENTRY_SCHEMA, quoted_numbers)}|null))*+\s*+\]"
    return {
        "string": _STRING_PATTERN,
        "double": (
            f'{_FINITE_NUMBER_PATTERN}|"{_FINITE_NUMBER_PATTERN}"'
            if quoted_numbers
            else _FINITE_NUMBER_PATTERN
        ),
        "timestamp": f'"{ISO_TIMESTAMP_PATTERN}"',
        "bigint": r"-?\d++",
        "boolean": "true|false",
    }[dtype]


def _build_variant_parse_sql(
    json_col: str, schema: Schema, quoted_numbers: bool
) -> str:
    """Build SQL for the fallback path: read fields as variants, cast them and list type mismatches."""
    variant_fields = (
        f"cast(document as struct<{to_ddl(dict.fromkeys(schema, 'variant'))}>)"
    )
    casts = ", ".join(
        f"{_cast_variant('given.' + name, dtype, quoted_numbers)} as {name}"
        for name, dtype in schema.items()
    )
    type_mismatches = ", ".join(
        f"if(typed.{name} is null and {_is_non_null('given.' + name)}, '{name}', null)"
        for name in schema
    )
    fields = ", ".join(f"typed.{name} as {name}" for name in schema)
    result = f"struct({fields}, array_compact(array({type_mismatches})) as misfits)"
    return _bind_json_object(
        json_col,
        _let("given", variant_fields, _let("typed", f"struct({casts})", result)),
    )


def _bind_json_object(json_col: str, body: str) -> str:
    """Build SQL that binds the parsed variant to ``document`` within ``body``, if the input is one JSON object.

    Spark stops parsing after the first value, so the input is wrapped in an array, followed by its own
    hash. The hash is parsed as the second element only if the object has no trailing content.
    """
    wrapped = f"try_parse_json(concat('[', {json_col}, ',', string(xxhash64({json_col})), ']'))"
    is_single_value = (
        f"try_variant_get(listed, '$[1]', 'bigint') = xxhash64({json_col})"
    )
    unwrapped = _let("document", "variant_get(listed, '$[0]')", body)
    validated = _let("listed", wrapped, f"if({is_single_value}, {unwrapped}, null)")
    return rf"if({json_col} rlike r'^\s*+\{{', {validated}, null)"


def _is_non_null(value: str) -> str:
    return f"({value} is not null and not is_variant_null({value}))"


def _cast_variant(value: str, dtype: str, quoted_numbers: bool) -> str:
    """Build SQL that casts a variant to ``dtype``, yielding null for a null value or a type mismatch."""
    if dtype == LEVELS_TYPE:
        return f"if({_matches_levels_schema(value, quoted_numbers)}, try_cast({value} as {dtype}), null)"
    json_type = f"schema_of_variant({value})"
    text = f"try_cast({value} as string)"
    number = f"try_cast({value} as double)"
    if dtype == "timestamp":
        with_seconds = rf"regexp_replace({text}, r'(T\d\d:\d\d)(?=[Z+-])', '$1:00')"
        return rf"if({with_seconds} rlike r'^{ISO_TIMESTAMP_PATTERN}\z', try_cast({with_seconds} as {dtype}), null)"
    is_number = f"{json_type} not in ('STRING', 'BOOLEAN')"
    is_quoted_number = (
        rf"{text} rlike r'^{DECIMAL_PATTERN}\z'" if quoted_numbers else "false"
    )
    matches_type = {
        "string": f"{json_type} = 'STRING'",
        "boolean": f"{json_type} = 'BOOLEAN'",
        "double": f"({is_number} or {is_quoted_number}) and abs({number}) < double('inf')",
        "bigint": f"{is_number} and {number} = try_cast({value} as bigint)",
    }[dtype]
    return f"if({matches_type}, try_cast({value} as {dtype}), null)"


def _matches_levels_schema(value: str, quoted_numbers: bool) -> str:
    """Build SQL that checks a variant is an array of nulls or objects whose price and amount are doubles."""
    entry_fields = f"try_cast(entry as struct<{to_ddl(dict.fromkeys(_LEVEL_ENTRY_SCHEMA, 'variant'))}>)"
    checks = [
        f"(not {_is_non_null(field)} or {_cast_variant(field, 'double', quoted_numbers)} is not null)"
        for field in (f"parts.{name}" for name in _LEVEL_ENTRY_SCHEMA)
    ]
    is_valid_entry = _let(
        "parts", entry_fields, " and ".join(["parts is not null", *checks])
    )
    return f"forall(try_cast({value} as array<variant>), entry -> not {_is_non_null('entry')} or {is_valid_entry})"
