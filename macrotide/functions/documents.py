"""Parse, serialize and hash JSON documents stored in string columns."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrotide.functions.columns import Expression, as_column, alias_columns

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def string_fields_ddl(names: Iterable[str]) -> str:
    """Build DDL that declares every field as a string, so a mistyped value affects only its own field when cast."""
    return ", ".join(f"{name} string" for name in names)


def parse_json_object(text: Expression, fields_ddl: str) -> Column:
    """Parse the text into a struct with schema ``fields_ddl``, or null unless it is exactly one complete JSON object.

    ``from_json`` alone returns partial results for truncated documents and ignores trailing content.
    The text is therefore wrapped in an envelope object whose last field is reached only if the
    document is complete. The few documents that do not match the schema go through a slower fallback
    parser, which distinguishes malformed JSON from a field type mismatch.

    Trailing content that starts with a comma or a brace could be parsed as part of the envelope. The text must
    therefore also parse as the only element of an array. No trailing content passes both checks.
    """
    envelope_json = F.concat(
        F.lit('{"body":'), as_column(text), F.lit(',"closed":true}')
    )
    envelope_ddl = f"body struct<{fields_ddl}>, closed boolean"

    def extract_body(parsed: Column) -> Column:
        return F.when(parsed["closed"], parsed["body"])

    def extract_body_with_fallback(parsed: Column) -> Column:
        lenient_parse = F.try_variant_get(
            F.try_parse_json(envelope_json), "$", f"struct<{envelope_ddl}>"
        )
        return F.when(F.isnull(parsed["misfit"]), extract_body(parsed)).otherwise(
            _evaluate_once(lenient_parse, extract_body)
        )

    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), as_column(text), F.lit("]"))) == 1
    )
    strict_parse = F.from_json(
        envelope_json, f"{envelope_ddl}, misfit string", _STRICT_JSON_OPTIONS
    )
    return F.when(
        is_single_value, _evaluate_once(strict_parse, extract_body_with_fallback)
    )


def json_field_type(text: Expression, field: str) -> Column:
    """Return the type of a top-level JSON field, such as ``STRING``, ``BOOLEAN``, ``OBJECT`` or ``ARRAY``."""
    value = F.try_variant_get(
        F.try_parse_json(as_column(text)), f"$.{field}", "variant"
    )
    return F.substring_index(F.schema_of_variant(value), "<", 1)


def to_canonical_json(fields: Mapping[str, Expression]) -> Column:
    """Serialize the fields as a JSON object with sorted keys, so that equal content has an equal digest."""
    return F.to_json(
        F.struct(*alias_columns(dict(sorted(fields.items())))),
        {"ignoreNullFields": "false"},
    )


def sha256_hex(text: Expression) -> Column:
    """Return the lowercase hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(as_column(text), 256)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)
