"""Parse saved API responses, whose bodies are JSON arrays of objects, into records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parse strict JSON and lift the parser's default limits on value length and nesting depth.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
FAILED_OUTCOMES = ("http_error", "bad_body", "too_deep")

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_STRING_STARTING_WITH_BRACE = r'"(\{|\\u007[bB])'
# Match a number that has an exponent or exceeds double precision. The second pattern skips strings to find the next one.
_PRECISION_SENSITIVE_NUMBER = r"-?(?=[\d.]*+[eE]|[\d.]{17})(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
_UP_TO_PRECISION_SENSITIVE_NUMBER = rf'\G((?:{_JSON_STRING}|[^"\d-]++|(?!{_PRECISION_SENSITIVE_NUMBER})[\d.eE+-]++)*+)({_PRECISION_SENSITIVE_NUMBER})'
# Use a hash of the body as the sentinel so that the body's own content cannot spoof it.
_SENTINEL_SQL = "hex(xxhash64(body))"


def _parse_json(json_sql: str, schema: str) -> Column:
    return F.from_json(F.expr(json_sql), schema, JSON_OPTIONS)


def _with_array_elements(responses_df: DataFrame) -> DataFrame:
    """Add each successful response's array ``elements`` as strings, or null if the body is not exactly one JSON array.

    Spark ignores trailing content after the first JSON value. To detect it, the body is parsed as the first of
    two arrays, with a sentinel in the second. Spark would also round precision-sensitive numbers, so these are
    quoted as strings and delimited by ``number_mark`` before parsing.
    """
    escaped_body_sql = rf"""if(number_mark IS NULL, body, regexp_replace(
        body, r'{_UP_TO_PRECISION_SENSITIVE_NUMBER}', '$1"' || number_mark || '$2' || number_mark || '"'))"""
    wrapped_body_sql = f"""if(http_status < 400, '[' || {escaped_body_sql} || ',["' || {_SENTINEL_SQL} || '"]]', NULL)"""
    marker_sql = rf"if(body RLIKE r'\d([eE][+\d-]|[\d.]{{16}})', '<' || {_SENTINEL_SQL} || '>', NULL)"
    return (
        responses_df.selectExpr("*", f"{marker_sql} AS number_mark")
        .withColumn("arrays", _parse_json(wrapped_body_sql, "array<array<string>>"))
        .selectExpr(
            "* EXCEPT (arrays)",
            f"if(get(arrays, 1) = array({_SENTINEL_SQL}), arrays[0], NULL) AS elements",
        )
    )


def _restore_numbers_sql(value_sql: str) -> str:
    """Build SQL that restores the original precision-sensitive number literals in a record or field value."""
    unquoted_sql = (
        f"""replace(replace({value_sql}, '"' || number_mark), number_mark || '"')"""
    )
    return f"if(number_mark IS NULL, {value_sql}, replace({unquoted_sql}, number_mark))"


def _classify_replies(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and ``records``, an array with one (record_no, record) struct per JSON object."""
    # String elements are returned decoded and can look like objects. Blank them out to tell the two apart.
    has_ambiguous_strings = F.expr(
        f"elements IS NOT NULL AND body RLIKE r'{_STRING_STARTING_WITH_BRACE}'"
    )
    masked_elements = _parse_json(
        f"""regexp_replace(body, r'{_JSON_STRING}', '""')""", "array<string>"
    )
    # The parser validates skipped fields at any depth, and only a single JSON value is valid in both positions.
    validation_result = _parse_json(
        f"""'{{"a":' || body || ',"b":[' || body || '],"seal":"' || {_SENTINEL_SQL} || '"}}'""",
        "seal string",
    )
    outcome = (
        F.when(F.expr("http_status IS NULL OR http_status >= 400"), "http_error")
        .when(
            F.expr("records IS NOT NULL"),
            F.expr("if(size(records) = 0, 'empty', 'ok')"),
        )
        .when(
            F.col("body").rlike(r"^\s*+\[")
            & (validation_result["seal"] == F.expr(_SENTINEL_SQL)),
            "too_deep",
        )
        .otherwise("bad_body")
    )
    return (
        _with_array_elements(responses_df)
        .withColumn(
            "shapes",
            F.when(has_ambiguous_strings, masked_elements).otherwise(F.col("elements")),
        )
        .selectExpr(
            "* EXCEPT (elements, shapes)",
            """array_compact(transform(arrays_zip(elements, shapes), (pair, position) ->
                   if(startswith(pair.shapes, '{'), struct(position AS record_no, pair.elements AS record), NULL)
               )) AS records""",
        )
        .withColumn("outcome", outcome)
    )


def scan_replies(responses_df: DataFrame) -> DataFrame:
    """Explode responses into one row per record, with its top-level ``fields`` as a map.

    A response without records yields one row with null record columns. ``record_no`` is the record's array index.
    Numbers keep their full precision.

    ``outcome`` is 'http_error' if the status is null or at least 400, 'bad_body' if the body is not a single JSON
    array, 'empty' if the array contains no objects, and 'ok' otherwise. A valid array with an element nested more
    than 1,000 levels deep, which Spark can validate but not serialize, is 'too_deep'.
    """
    return (
        _classify_replies(responses_df)
        .selectExpr(
            "response_id",
            "endpoint",
            "http_status",
            "outcome",
            "number_mark",
            "inline_outer(records)",
        )
        .withColumn("fields", _parse_json("record", "map<string,string>"))
        .selectExpr(
            "* EXCEPT (number_mark, record, fields)",
            f"{_restore_numbers_sql('record')} AS record",
            f"if(number_mark IS NULL, fields, transform_values(fields, (_, cell) -> {_restore_numbers_sql('cell')})) AS fields",
        )
    )
