"""Parse the historian's JSON responses.

A response looks like `{"Data": [{"Samples": [{"TimeStamp": ..., "Value": ..., "Quality": 3}]}]}`.
Only the first `Data` element is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    exists,
    from_json,
    get,
    inline,
    json_array_length,
    lit,
    lower,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from ullage.functions.times import parse_timestamp
from ullage.functions.values import prevent_inlining

# Retrieval modes: the last known value at each grid point, or the raw samples as stored.
# Any other mode returns interpolated values.
HELD_MODE = "lab"
RAW_MODES = ("rawbytime", "rawwithgaps")

_SAMPLE_SCHEMA = "struct<TimeStamp: string, Value: string, Quality: int>"
_RESPONSE_SCHEMA = (
    f"struct<Data: array<struct<Samples: array<{_SAMPLE_SCHEMA}>>>, is_end: boolean>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UNQUOTED_NUMBER_PATTERN = (
    r'("Value"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'
)


def _parse_envelope(payload: Column, item_type: str = _RESPONSE_SCHEMA) -> Column:
    """Parse a payload with a sentinel appended, since `from_json` ignores trailing text."""
    wrapped = concat(lit('{"items":['), payload, lit(',{"is_end":true}]}'))
    return from_json(
        wrapped, f"items array<{item_type}>, rejected string", _STRICT_JSON_OPTIONS
    )


def _extract_json_objects(parent: Column, field: str) -> Column:
    """Extract the elements of an array field as JSON strings, with null for non-object elements.

    Return null if the field is not an array. Once parsed as text, an object is indistinguishable
    from a string containing JSON, so types are detected on a copy with all strings emptied.
    """
    elements = from_json(parent, f"{field} array<string>")[field]
    masked_json = regexp_replace(
        from_json(parent, f"{field} string")[field], _JSON_STRING_PATTERN, '""'
    )
    masked_elements = from_json(masked_json, "array<string>")
    return zip_with(
        elements, masked_elements, lambda x, masked: when(masked.startswith("{"), x)
    )


def _parse_sample_by_sample(payload: Column) -> Column:
    """Parse samples individually, as a slower fallback for valid JSON with type mismatches."""
    is_single_value = json_array_length(concat(lit("["), payload, lit(",0]"))) == 2
    is_strict = array_size(_parse_envelope(payload, "string")["items"]) == 2
    samples = _extract_json_objects(
        get(_extract_json_objects(payload, "Data"), 0), "Samples"
    )
    return when(
        is_single_value & is_strict,
        transform(samples, lambda x: from_json(x, _SAMPLE_SCHEMA)),
    )


def _to_typed_sample(sample: Column, seq: Column) -> Column:
    return struct(
        seq.alias("seq"),
        parse_timestamp(sample["TimeStamp"]).alias("ts"),
        sample["Value"].alias("raw_value"),
        sample["Quality"].alias("quality"),
    )


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Parse each response into `samples` (seq, ts, raw_value, quality) and a `status`.

    The status is 'malformed' if the sample array cannot be parsed, 'empty' if the historian had no
    data, 'bad_time' if any sample lacks a valid timestamp, and otherwise 'ok'. The retrieval mode
    is lowercased. The raw payload is retained only for failed responses, for manual inspection.
    """
    # Quote numeric values to preserve their formatting: the parser would turn 1.50 into 1.5.
    payload = regexp_replace("payload", _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    items = col("envelope.items")
    is_complete = (array_size(items) == 2) & get(items, 1)["is_end"]
    raw_samples = when(
        is_complete & col("envelope.rejected").isNull(),
        get(items[0]["Data"], 0)["Samples"],
    ).otherwise(_parse_sample_by_sample(payload))
    status = (
        when(col("samples").isNull(), "malformed")
        .when(array_size("samples") == 0, "empty")
        .when(exists("samples", lambda sample: sample["ts"].isNull()), "bad_time")
        .otherwise("ok")
    )
    return (
        payloads.withColumn("envelope", prevent_inlining(_parse_envelope(payload)))
        .withColumn(
            "samples", prevent_inlining(transform(raw_samples, _to_typed_sample))
        )
        .withColumns({"status": status, "retrieval_mode": lower("retrieval_mode")})
        .withColumn("payload", when(has_failed(), col("payload")))
        .drop("envelope")
    )


def has_failed() -> Column:
    """Check whether a response failed to parse. An empty response is not a failure."""
    return col("status").isin("malformed", "bad_time")


def in_mode(*modes: str) -> Column:
    """Check whether the lowercased retrieval mode of a response or request is in `modes`."""
    return lower("retrieval_mode").isin(*modes)


def sample_precedence_order() -> list[Column | str]:
    """Return sort keys for deduplicating samples within the same second.

    The last row in this order takes precedence: the first sample of the latest response.
    """
    return ["response_id", -col("seq")]


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return the failed responses to quarantine, with their status and raw payload."""
    return responses.where(has_failed()).drop("samples")


def flatten_samples(responses: DataFrame, *columns: str) -> DataFrame:
    """Explode parsed responses into one row per sample, keeping the given response columns."""
    return responses.select(*columns, inline("samples"))
