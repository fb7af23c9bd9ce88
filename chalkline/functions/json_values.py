"""Helpers for JSON in string columns: answer values, option values, forms and message bodies.

Spark's JSON functions accept single quotes and trailing text, and don't distinguish 1 from "1".
These wrappers are strict and treat malformed JSON as a missing value.

Functions that run once per answer avoid `from_json` and lambdas, since either would disable
whole-stage codegen for the wide rows being processed.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions import ColumnOrName, arrays, as_column
from chalkline.functions.text import try_parse

# RFC 8259 tokens. Possessive quantifiers prevent regex stack overflows on very long input.
_WHITESPACE = r"[ \t\r\n]*+"
_UNESCAPED = r'[^"\\\x00-\x1f]'
_STRING_CONTENT = rf'(?:{_UNESCAPED}++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+'
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_NUMBER = rf"{_INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR = rf'"{_STRING_CONTENT}"|{_NUMBER}|true|false|null'
_TOKENS = rf"(?:{_WHITESPACE}(?:{_SCALAR}|[\[\]{{}},:]))++"


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one valid JSON value. Never returns null.

    Only nested values need the parser. It ignores anything after the first value, so we append a
    sentinel that the input can't forge and check that the parser reads it back.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    is_flat = _is_full_match(
        text, rf"{_SCALAR}|\[{_comma_separated_pattern(_SCALAR)}\]"
    )
    is_nested = _is_full_match(text, _TOKENS) & (
        F.get_json_object(wrapped, "$[1]") == sentinel
    )
    return F.coalesce(is_flat | is_nested, F.lit(False))


def is_json_object(text: ColumnOrName) -> Column:
    return _starts_with(text, "{") & is_json(text)


def is_json_array(text: ColumnOrName) -> Column:
    """Check whether the text is an array, assuming it is valid JSON."""
    return _starts_with(text, "[")


def is_empty_string(text: ColumnOrName) -> Column:
    return _is_full_match(text, '""')


def is_blank(text: ColumnOrName) -> Column:
    """Check for missing or invalid JSON, JSON null, `[]`, or an empty or space-only string."""
    return ~is_json(text) | _is_full_match(
        text, rf'null|\[{_WHITESPACE}\]|"(?: |\\u0020)*+"'
    )


def parse_string(text: ColumnOrName) -> Column:
    """Decode a JSON string, or return null for other input. Only escapes need the parser."""
    text = as_column(text)
    has_no_escapes = text.rlike(rf'\A"{_UNESCAPED}*+"\z')
    decoded = F.when(
        _is_full_match(text, f'"{_STRING_CONTENT}"'),
        F.try_parse_json(text).cast("string"),
    )
    return F.when(has_no_escapes, F.btrim(text, F.lit('"'))).otherwise(decoded)


def to_plain_text(text: ColumnOrName) -> Column:
    """Decode JSON strings and leave other values as is. JSON null and invalid input become null."""
    raw_json = F.when(is_json(text) & ~_is_full_match(text, "null"), as_column(text))
    return F.coalesce(parse_string(text), raw_json)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal from a JSON number or string."""
    digits = F.regexp_extract(to_plain_text(text), r"\A-?[0-9]{1,15}(?:\.[0-9]+)?\z", 0)
    return try_parse(digits, "double")


def string_token(content: ColumnOrName) -> Column:
    """Build the comparison token for a string. The leading quote distinguishes "1" from 1."""
    return F.concat(F.lit('"'), content)


def scalar_token(text: ColumnOrName) -> Column:
    """Return the comparison token for a JSON string or integer, or null for other input."""
    integer = F.when(
        _is_full_match(text, _INTEGER), F.regexp_replace(text, r"\s|-(?=0)", "")
    )
    return F.coalesce(string_token(parse_string(text)), integer)


def element_tokens(text: ColumnOrName) -> Column:
    """Return the comparison tokens for a JSON array's elements, or null for other input."""
    tokens = F.try_parse_json(_quote_numbers(_tag_strings(text))).cast("array<string>")
    return F.when(is_json_array(text) & is_json(text), tokens)


def parse_object(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map, preserving key order. Returns null for other input.

    Strings are decoded and other values remain JSON text. Duplicate keys keep their last value.
    """
    members = F.when(is_json_object(text), F.from_json(text, "map<string,string>"))
    return arrays.bind(members, _deduplicate_keys)


def parse_object_array(text: ColumnOrName) -> Column:
    """Parse a JSON array into maps of plain-text values. Non-object elements become null.

    Duplicate keys keep their last value.
    """

    def parse_element(element: Column, tagged: Column) -> Column:
        return F.when(
            tagged.startswith("{"), F.from_json(element, "map<string,string>")
        )

    def parse_elements(flat_json: Column) -> Column:
        tagged = F.from_json(_tag_strings(flat_json), "array<string>")
        return F.zip_with(
            F.from_json(flat_json, "array<string>"), tagged, parse_element
        )

    # Quote numbers and nested values first so the parser doesn't reformat them.
    member_pattern = rf'"{_STRING_CONTENT}"{_WHITESPACE}:{_WHITESPACE}(?:{_SCALAR})'
    flat_object_pattern = rf"\{{{_comma_separated_pattern(member_pattern)}\}}"
    all_flat = _is_full_match(
        text, rf"\[{_comma_separated_pattern(flat_object_pattern)}\]"
    )
    fast_path = F.from_json(_quote_numbers(text), "array<map<string,string>>")
    fallback = arrays.bind(_quote_numbers(_quote_nested(text, depth=3)), parse_elements)
    objects = F.when(all_flat, fast_path).when(
        is_json_array(text) & is_json(text), fallback
    )
    return F.transform(objects, _deduplicate_keys)


def get_string_field(text: ColumnOrName, key: str) -> Column:
    """Extract a top-level string field from a JSON object, or return null if there is none.

    Most messages contain only this key, so they take a regex fast path that skips the parser.
    """

    def to_string_or_null(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))

    single_key_pattern = _WHITESPACE.join(
        (r"\A", r"\{", f'"{re.escape(key)}"', ":", f'"({_UNESCAPED}*+)"', r"\}", r"\z")
    )
    parsed = arrays.bind(F.from_json(text, f"`{key}` variant")[key], to_string_or_null)
    matched = F.when(
        as_column(text).rlike(single_key_pattern),
        F.regexp_extract(text, single_key_pattern, 1),
    )
    return matched.when(is_json_object(text), parsed)


def encode_string(content: ColumnOrName) -> Column:
    """Encode text as a JSON string, and null as JSON null."""
    return F.btrim(F.to_json(F.array(content)), F.lit("[]"))


def encode_value(value: ColumnOrName) -> Column:
    """Encode a value of any type as JSON."""
    return F.regexp_extract(F.to_json(F.array(value)), r"(?s)\A.(.*).\z", 1)


def merge_objects(first: Column, second: Column) -> Column:
    """Concatenate the members of two compact JSON objects. The second may be empty or null."""
    suffix = F.nullif(F.substr(second, F.lit(2)), F.lit("}"))
    return F.coalesce(F.concat(F.regexp_replace(first, r"\}\z", ","), suffix), first)


def replace_numbers(
    text: ColumnOrName, prefix: str, suffix: str, integers: bool = True
) -> Column:
    """Wrap each JSON number in `prefix` and `suffix`, which are regex replacement strings.

    Integers are left unchanged if `integers` is false.
    """
    skip_pattern = rf'"{_STRING_CONTENT}"|[^"0-9-]++' + (
        "" if integers else f"|{_INTEGER}(?![.eE])"
    )
    return F.regexp_replace(
        text, rf"\G((?:{skip_pattern})*+)({_NUMBER})", f"$1{prefix}$2{suffix}"
    )


def to_single_line(text: ColumnOrName) -> Column:
    """Replace line breaks in JSON text with spaces. Invalid input becomes JSON null."""
    return F.when(is_json(text), F.regexp_replace(text, r"[\r\n]", " ")).otherwise(
        "null"
    )


def _comma_separated_pattern(item_pattern: str) -> str:
    padded = f"{_WHITESPACE}(?:{item_pattern}){_WHITESPACE}"
    return f"(?:{padded}(?:,{padded})*+|{_WHITESPACE})"


def _is_full_match(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A{_WHITESPACE}(?:{pattern}){_WHITESPACE}\z")


def _starts_with(text: ColumnOrName, bracket: str) -> Column:
    return as_column(text).rlike(rf"\A{_WHITESPACE}{re.escape(bracket)}")


def _tag_strings(text: ColumnOrName) -> Column:
    """Prefix each string's content with a quote so strings can be identified after parsing."""
    return F.regexp_replace(text, f'"({_STRING_CONTENT})"', r'"\\"$1"')


def _quote_numbers(text: ColumnOrName) -> Column:
    """Convert numbers to strings so the parser doesn't reformat them."""
    return replace_numbers(text, '"', '"')


def _quote_nested(text: ColumnOrName, depth: int) -> Column:
    """Encode each array or object at the 1-based nesting `depth` as a JSON string."""

    def consume_token(acc: Column, token: Column) -> Column:
        is_open = token.isin("[", "{")
        is_close = token.isin("]", "}")
        level = acc["level"] + is_open.cast("int")
        start = F.when(is_open & (level == depth), 1).otherwise(2)
        stop = F.length(encode_string(token)) + (is_close & (level == depth)).cast(
            "int"
        )
        escaped = F.substring(encode_string(token), start, stop - start)
        output = F.concat(acc["text"], F.when(level < depth, token).otherwise(escaped))
        return F.struct(
            (level - is_close.cast("int")).alias("level"), output.alias("text")
        )

    token_pattern = rf'[\[\]{{}}]|(?:"{_STRING_CONTENT}"|[^"\[\]{{}}]++)++'
    tokens = F.regexp_extract_all(text, F.lit(token_pattern), 0)
    return F.aggregate(tokens, F.expr("struct(0 AS level, '' AS text)"), consume_token)[
        "text"
    ]


def _deduplicate_keys(members: Column) -> Column:
    keys = F.array_distinct(F.map_keys(members))
    entries = F.map_entries(members)
    last_entries = F.transform(
        keys, lambda key: arrays.find_last_by_field(entries, "key", key)
    )
    has_duplicates = F.size(keys) < F.size(members)
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(members)
