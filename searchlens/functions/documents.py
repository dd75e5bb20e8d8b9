"""Expressions for parsing CSV and JSON documents stored in a column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchlens.functions.arrays import evaluate_once, prefix_scan

# Matches a CSV field: an optional quoted part (quotes escaped by doubling), then anything up to a comma or line end.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'

# Matches JSON text up to and including the next array bracket, skipping brackets inside string literals.
_UP_TO_BRACKET_PATTERN = r'(?s)(?=.)(?:[^"\[\]]++|"(?:[^"\\]++|\\.)*+"?)*+[\[\]]?'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def split_csv_records(document: Column) -> Column:
    """Split a CSV document into its non-empty records. A line break inside quotes does not end a record."""
    return F.regexp_extract_all(
        document,
        F.lit(rf"(?=[^\r\n]){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"),
        0,
    )


def csv_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them. Unlike ``from_csv``, this needs no fixed field count."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def first_json_char(document: Column) -> Column:
    """Return the first non-whitespace character of a JSON document."""
    return F.substring(F.btrim(document, F.lit(" \t\r\n")), 1, 1)


def parse_strict_json(document: Column, data_type: str) -> Column:
    """Parse a JSON document, returning null unless the entire document is valid.

    On its own, ``from_json`` returns partial results on error and ignores text after the first value. The document is
    therefore wrapped in an envelope with a final sentinel field, which is only parsed if the document ends correctly.
    """
    envelope = F.concat(F.lit('{"value":'), document, F.lit(',"closed":true}'))
    parsed = F.from_json(
        envelope,
        f"value {data_type}, closed boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    return evaluate_once(
        parsed,
        lambda result: F.when(
            result["closed"] & result["corrupt"].isNull(), result["value"]
        ),
    )


def is_valid_json(document: Column) -> Column:
    """Check whether a document is a single well-formed JSON object or array, regardless of schema."""
    return (
        first_json_char(document).isin("{", "[")
        & parse_strict_json(document, "string").isNotNull()
    )


def extract_json_arrays(document: Column) -> Column:
    """Extract all arrays from a JSON document, at any nesting depth. Return null if the document is invalid.

    Each entry has its ``depth`` and its ``items`` as JSON text, where a nested array is replaced by ``[n]``, its index
    in the result. Entry 0 wraps the document itself. The JSON parser has a nesting limit, so the text is flattened
    before parsing: it is split at array brackets, and the segments are concatenated by depth.
    """

    def flatten(segments: Column, open_counts: Column) -> Column:
        def rewrite_segment(segment: Column, index: Column) -> Column:
            arrays_opened = F.zeroifnull(F.get(open_counts, index - 1))
            depth = 2 * arrays_opened - index
            starts_array = (index == 0) | F.get(segments, index - 1).endswith("[")
            prefix = F.concat_ws(
                "",
                F.lit(',{"number":'),
                arrays_opened,
                F.lit(',"depth":'),
                depth,
                F.lit(',"items":['),
            )
            suffix = F.when(
                segment.endswith("["), F.concat_ws("", arrays_opened + 1, F.lit("]"))
            ).otherwise("}")
            text = F.concat_ws("", F.when(starts_array, prefix), segment, suffix)
            return F.struct(
                depth.alias("depth"), index.alias("place"), text.alias("text")
            )

        def parse_segments(sorted_segments: Column) -> Column:
            flat_json = F.concat(
                F.lit("[null"), F.array_join(sorted_segments["text"], ""), F.lit("]")
            )
            arrays = parse_strict_json(
                flat_json, "array<struct<number: int, depth: int, items: string>>"
            )
            return F.when(
                sorted_segments[0]["depth"] == 0, F.sort_array(F.array_compact(arrays))
            )

        return evaluate_once(
            F.sort_array(F.transform(segments, rewrite_segment)), parse_segments
        )

    def extract_from_segments(segments: Column) -> Column:
        open_flags = F.transform(
            segments, lambda segment: segment.endswith("[").cast("int")
        )
        return F.when(
            segments.isNotNull(),
            evaluate_once(
                prefix_scan(open_flags),
                lambda open_counts: flatten(segments, open_counts),
            ),
        )

    return evaluate_once(
        F.regexp_extract_all(
            F.concat(document, F.lit("]")), F.lit(_UP_TO_BRACKET_PATTERN), 0
        ),
        extract_from_segments,
    )
