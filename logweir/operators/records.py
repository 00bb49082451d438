"""JSON records: writing them, reading them without trusting them, and checking them against a schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    expr,
    from_json,
    json_array_length,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    struct,
    to_json,
    when,
)

from logweir.operators.frames import evaluate_once
from logweir.schemas import Field, Record

_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# A member whose number the typed reader would spell anew, like 1.10 and 1e3.
_NON_ROUNDTRIP_NUMBER = r'"\s*+:\s*+(?:-0|-?\d++[.eE])'
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\],:]|[^"{}\[\],:]++'
_INTEGER = r"\A-?\d+\z"

# Cuts an object's tokens at the colons and commas of its top level, which leaves names and values in turn.
_SPLIT_TOP_LEVEL_SQL = """
    aggregate(
        {tokens},
        named_struct('depth', 0, 'parts', CAST(array() AS array<string>), 'part', ''),
        (seen, token) -> IF(
            seen.depth = 1 AND token IN (':', ',', '}}'),
            named_struct('depth', 1, 'parts', array_append(seen.parts, btrim(seen.part, ' \\t\\n\\r')), 'part', ''),
            named_struct(
                'depth', seen.depth + int(token IN ('{{', '[')) - int(token IN ('}}', ']')),
                'parts', seen.parts,
                'part', IF(seen.depth = 0, '', seen.part || token))),
        seen -> seen.parts)"""

# By the type of a field: JSON from which the typed reader gets the field's value, given its JSON `text` as written.
_QUOTED = "btrim(to_json(array(text)), '[]')"
_COERCED_VALUE_SQL = {
    "string": f"IF(left(text, 1) IN ('\"', 'n'), text, {_QUOTED})",
    "int": f"IF(text RLIKE r'{_INTEGER}', string(try_cast(text AS int)), NULL)",
    "bigint": f"IF(text RLIKE r'{_INTEGER}', string(try_cast(text AS bigint)), NULL)",
    "variant": f"IF(try_parse_json(text) IS NULL, {_QUOTED}, text)",
    "array<string>": "IF(startswith(text, '['), to_json(from_json(text, 'array<string>')), NULL)",
}


def json_object(*values: Column | str) -> Column:
    """These columns as one JSON object. Nulls are written out."""
    return to_json(struct(*values), {"ignoreNullFields": "false"})


def encode_record(record: Record) -> Column:
    """A row as one JSON object under the record's JSON names."""
    return json_object(*(col(field.column).alias(field.json_name) for field in record))


def decode_records(
    rows: DataFrame, record: Record, payload: str = "payload"
) -> DataFrame:
    """Add the record's typed columns, and ``is_object``: whether the payload is one whole JSON object.

    Names match exactly and at the top level; of repeated names the last wins. A text field holding another
    JSON type gives its JSON text. Any other field that is missing or mistyped is null, and the rest of the
    record is kept. Fields of type ``variant`` are left for the caller to interpret. What is no object has only nulls.
    """
    text, parsed = col(payload), col("_parsed")
    types = {field.json_name: field.type for field in record}
    # One mistyped field makes the typed reader call a whole record corrupt, and it rewrites what it finds in a text
    # field unless that is text. Only such records are mended, member by member, and read again.
    is_odd = parsed[_CORRUPT_RECORD_COLUMN].isNotNull()
    if texts := [name for name in types if types[name] == "string"]:
        is_nested = (
            f"startswith(_parsed.`{name}`, '{bracket}')"
            for name in texts
            for bracket in "[{"
        )
        is_odd = (
            is_odd | expr(" OR ".join(is_nested)) | text.rlike(_NON_ROUNDTRIP_NUMBER)
        )
    mended = when(_has_object_syntax(text), _coerce_payload(payload, types))
    decoded = when(is_odd, _parse(mended, types)).when(
        _is_single_json_value(text), parsed
    )
    typed = evaluate_once(
        evaluate_once(rows, "_parsed", _parse(text, types)), "_record", decoded
    )
    fields = {field.column: col("_record")[field.json_name] for field in record}
    return typed.withColumns(fields | {"is_object": col("_record").isNotNull()}).drop(
        "_parsed", "_record"
    )


def variant_integer(value: Column, type_name: str) -> Column:
    """A JSON integer that fits the type. Quoted numbers, fractions and everything else give null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(type_name))


def validate_records(
    rows: DataFrame, records: Mapping[str, Record], payload: str = "payload"
) -> DataFrame:
    """Add ``violations``, an array of ``(field_name, problem)``, to the rows of the topics in ``records``.

    Every field of a topic's record is required. The problems are ``not_object`` (for the whole payload),
    ``missing`` and ``wrong_type``. JSON null is a wrong type; extra fields and huge integers are fine.
    """
    parsed = col("_parsed")
    types = {
        field.json_name: "variant" for record in records.values() for field in record
    }
    typed = evaluate_once(
        rows.filter(col("topic").isin(*records)), "_parsed", _parse(col(payload), types)
    )
    looks_valid = when(parsed[_CORRUPT_RECORD_COLUMN].isNotNull(), False)
    findings = when(~col("is_object"), array(_violation_struct("", lit("not_object"))))
    findings = findings.when(col("_members").isNull(), array())
    for topic, record in records.items():
        is_topic = col("topic") == topic
        looks_valid = looks_valid.when(
            is_topic, expr(" AND ".join(map(_exact_type_match_sql, record)))
        )
        findings = findings.when(
            is_topic,
            array(
                *(
                    _violation_struct(field.json_name, _field_violation(field))
                    for field in record
                )
            ),
        )
    return (
        _with_members(typed, payload, ~looks_valid.eqNullSafe(True))
        .withColumn(
            "violations",
            F.filter(findings, lambda finding: finding["problem"].isNotNull()),
        )
        .drop("_members", "is_object")
    )


def _parse(text: Column, types: Mapping[str, str]) -> Column:
    fields = "".join(f"`{name}` {type_name}, " for name, type_name in types.items())
    return from_json(text, f"{fields}{_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON)


def _with_members(rows: DataFrame, payload: str, is_odd: Column) -> DataFrame:
    """Replace ``_parsed`` by ``is_object`` and, for odd objects only, by their ``_members``.

    These are their names, last member first, and then the JSON texts of their values, just as written.
    """
    text = col(payload)
    flagged = rows.withColumns(
        {
            "_is_odd": is_odd.eqNullSafe(True),
            "is_object": _is_object(text, col("_parsed")),
        }
    )
    is_odd_object = col("_is_odd") & _has_object_syntax(text)
    members = _transform_members(
        payload, lambda names, values: f"reverse({names}) || reverse({values})"
    )
    found = evaluate_once(
        flagged.drop("_parsed"), "_members", when(is_odd_object, members)
    )
    return found.withColumn(
        "is_object", expr("IF(_is_odd, _members IS NOT NULL, is_object)")
    ).drop("_is_odd")


def _transform_members(payload: str, combine: Callable[[str, str], str]) -> Column:
    """What ``combine`` makes of an object's names and the JSON texts of its values. It takes and gives SQL."""
    parts = _SPLIT_TOP_LEVEL_SQL.format(
        tokens=f"regexp_extract_all(`{payload}`, r'{_TOKEN}', 0)"
    )
    names = "from_json('[' || array_join(filter(parts, (part, n) -> n % 2 = 0), ',') || ']', 'array<string>')"
    values = "filter(parts, (part, n) -> n % 2 = 1)"
    return expr(f"transform(array({parts}), parts -> {combine(names, values)})[0]")


def _coerce_payload(payload: str, types: Mapping[str, str]) -> Column:
    """An object with only the wanted members, each with a value that fits its type."""
    type_of = ", ".join(f"'{name}', '{type_name}'" for name, type_name in types.items())
    value_of = {
        type_name: _COERCED_VALUE_SQL.get(type_name, "text")
        for type_name in types.values()
    }
    cases = " ".join(
        f"WHEN '{type_name}' THEN coalesce({value}, 'null')"
        for type_name, value in value_of.items()
    )
    member = f"'\"' || name || '\":' || CASE try_element_at(map({type_of}), name) {cases} END"
    members = _transform_members(
        payload,
        lambda names, values: f"zip_with({names}, {values}, (name, text) -> {member})",
    )
    return concat(lit("{"), array_join(members, ","), lit("}"))


def _has_object_syntax(text: Column) -> Column:
    # The parser refuses numbers of over a thousand digits. Shortening them changes nothing about the syntax.
    shortened = regexp_replace(text, r"(\d{9})\d++", "$1")
    # Inside a lambda this rarely needed test is interpreted, which keeps the generated code short.
    return exists(
        array(shortened),
        lambda short: _is_object(short, _parse(short, {"_any": "string"})),
    )


def _is_object(text: Column, parsed: Column) -> Column:
    return coalesce(
        parsed.isNotNull()
        & parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & _is_single_json_value(text),
        lit(False),
    )


def _is_single_json_value(text: Column) -> Column:
    # The parser stops at the end of the first object. Nothing can follow if the only "}" ends the text.
    # Otherwise the text must count as exactly one element of an array, with and without a successor.
    def elements(closing: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(closing)))

    flat = text.endswith("}") & (size(split(text, "}", 3)) == 2)
    return flat | ((elements("]") == 1) & (elements(",0]") == 2))


def _raw_field_sql(field: Field) -> str:
    """SQL for the JSON text of a field among the ``_members``; null if it is missing."""
    place = f"nullifzero(array_position(_members, '{field.json_name}'))"
    return f"try_element_at(_members, int({place} + size(_members) div 2))"


def _violation_struct(name: str, problem: Column) -> Column:
    return struct(lit(name).alias("field_name"), problem.alias("problem"))


def _all_strings_sql(variant: str) -> str:
    return f"forall(try_cast({variant} AS array<variant>), item -> schema_of_variant(item) = 'STRING')"


def _exact_type_match_sql(field: Field) -> str:
    value = f"_parsed.`{field.json_name}`"
    if field.type == "array<string>":
        return _all_strings_sql(value)
    return f"schema_of_variant({value}) = '{'STRING' if field.type == 'string' else 'BIGINT'}'"


def _field_violation(field: Field) -> Column:
    text = _raw_field_sql(field)
    fits = {
        "string": f"startswith({text}, '\"')",
        "array<string>": _all_strings_sql(f"try_parse_json({text})"),
    }
    test = fits.get(field.type, f"{text} RLIKE r'{_INTEGER}'")
    return expr(
        f"CASE WHEN {text} IS NULL THEN 'missing' WHEN {test} THEN NULL ELSE 'wrong_type' END"
    )
