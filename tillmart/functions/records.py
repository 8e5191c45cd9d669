"""Strict parsing of CSV and JSON records.

Spark's readers are permissive: they close unterminated quotes, pad short records and ignore
trailing content after a JSON object. Loads must reject these malformed records instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One RFC 4180 field. Possessive quantifiers keep matching linear and stack-safe on long inputs.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'

# Patterns for a JSON string and a JSON token. Brackets and commas in strings are not delimiters.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_TOKEN = _JSON_STRING + r'|[\[\]{},]|[^"\[\]{},]++'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _csv_pattern(field_count: int) -> str:
    return r"\A" + ",".join([_CSV_FIELD] * field_count)


def is_csv_record(line: Column, field_count: int) -> Column:
    """Check whether a line is a correctly quoted CSV record with exactly ``field_count`` fields."""
    return line.rlike(_csv_pattern(field_count) + r"\z")


def extract_csv_field(line: Column, position: int) -> Column:
    """Extract and unquote the field at a 1-based position in a valid CSV record; null if empty."""
    raw_field = F.regexp_extract(line, _csv_pattern(position), position)
    # Strip the enclosing quotes and unescape doubled quotes.
    return F.nullif(F.regexp_replace(raw_field, r'\A"|"("|\z)', "$1"), F.lit(""))


def parse_json_object(text: Column, fields_ddl: str = "") -> Column:
    """Parse the top-level fields of a JSON object using a DDL schema such as ``"id bigint"``.

    Returns null unless the text is exactly one object whose fields match their declared types.
    The text is wrapped in an array, followed by a sentinel element containing its hash. The
    sentinel only parses as the second element if the text is a single complete JSON value.
    """
    checksum = F.hash(text).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_seal":"'), checksum, F.lit('"}]}')
    )
    item_ddl = ", ".join(filter(None, (fields_ddl, "_seal string")))
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{item_ddl}>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(document: Column) -> Column:
        items = document["items"]
        has_sentinel = (F.size(items) == 2) & (F.get(items, 1)["_seal"] == checksum)
        return F.when(document["unreadable"].isNull() & has_sentinel, F.get(items, 0))

    # Bind the document to a lambda variable so it is parsed once rather than once per reference.
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def extract_raw_json_field(text: Column, field_name: str) -> Column:
    """Extract a top-level field verbatim from a valid JSON object; the last duplicate key wins.

    Spark's parser would normalise the value, e.g. 1.50 to 1.5. This is slower, so use it sparingly.
    """

    def consume_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        is_boundary = (
            (state["depth"] == 0) | (depth == 0) | ((depth == 1) & (token == ","))
        )
        key = F.format_string(
            "[%s]", F.regexp_substr(state["member"], F.lit(_JSON_STRING))
        )
        is_target_field = is_boundary & (F.get_json_object(key, "$[0]") == field_name)
        return F.struct(
            depth.alias("depth"),
            F.when(is_boundary, "")
            .otherwise(F.concat(state["member"], token))
            .alias("member"),
            F.when(is_target_field, state["member"])
            .otherwise(state["wanted"])
            .alias("wanted"),
        )

    initial_state = F.expr(
        "CAST((0, '', NULL) AS struct<depth: int, member: string, wanted: string>)"
    )
    final_state = F.aggregate(
        F.regexp_extract_all(text, F.lit(_JSON_TOKEN), 0), initial_state, consume_token
    )
    return F.regexp_extract(
        final_state["wanted"], rf"(?s){_JSON_STRING}\s*:\s*(.*\S)", 1
    )
