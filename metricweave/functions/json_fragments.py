"""Validation and typing of JSON metric fragments.

A fragment is `{"idContainer": .., "timestamp": .., "metrics": {name: number}}`. It is accepted
when it is standard JSON (double quotes, no bare NaN or Infinity) starting with one object, any
trailing text ignored, with only those three top-level names:

* idContainer: a string (kept exactly) or a number (taken as its text, `7.0` and `7` differ);
* timestamp: a number or numeric string, truncated toward zero to BIGINT;
* metrics: absent (empty map) or an object of numbers, numeric strings or nulls, cast to FLOAT;
  a numeric string is one that the cast reads, `12.5f` and `0x1p3` included; a number too large
  for FLOAT is infinite; a repeated name keeps its last value.

Everything else is rejected with the first reason that applies: missing_value (null record or the
text null), malformed, unknown_field, missing_value (id or timestamp missing or null, metrics
null), wrong_type.

One `from_json` does the work: the id and timestamp are read as VARIANT to keep their JSON type,
metric values as text to keep repeated names and to validate every value. `json_object_keys`
supplies the top-level names. Only records that fail the first parse are parsed again, to tell
a non-object `metrics` (wrong type) from broken syntax.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("idContainer", "timestamp", "metrics")

_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
_FRAGMENT_SCHEMA = "idContainer VARIANT, timestamp VARIANT, metrics MAP<STRING,STRING>, _corrupt STRING"
_METRICS_TEXT_SCHEMA = "metrics STRING, _corrupt STRING"

_NUMERIC_OR_TEXT = "({t} = 'STRING' OR {t} = 'BIGINT' OR {t} = 'DOUBLE' OR startswith({t}, 'DECIMAL'))"


def _numeric_or_text(type_col: str) -> Column:
    return F.expr(_NUMERIC_OR_TEXT.format(t=type_col))


#: JSON white space.
_BLANK = " \t\n\r"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NESTED = rf'\{{(?:[^{{}}"]++|{_STRING})*+\}}'
_MEMBERS = rf'(?s)^(?:[^}}"]++|{_STRING})*+'
_ID_NUMBER = r'(?s).*"idContainer"\s*:\s*(-?[0-9][0-9.eE+-]*)'


def _number_as_written(value: Column) -> Column:
    """The source text of a numeric idContainer: parsing it would turn 1.50 into 1.5.

    Nested objects and anything after the first object are cut away before the name is looked up.
    """
    flat = F.regexp_replace(F.regexp_replace(value, r"^\s*\{", ""), F.lit(_NESTED), F.lit("0"))
    return F.regexp_extract(F.regexp_extract(flat, _MEMBERS, 0), _ID_NUMBER, 1)


def _truncated(variant: str, kind: str) -> Column:
    """A JSON number or numeric string truncated toward zero to BIGINT; null if it is neither or too large.

    Plain decimals lose their fraction as text, because a cast to a decimal type would round it.
    """
    text = F.expr(f"try_variant_get({variant}, '$', 'string')")
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)\.[0-9]*$", 1)
    return (
        F.when(F.col(kind) == "BIGINT", F.expr(f"try_variant_get({variant}, '$', 'bigint')"))
        .when(whole != "", whole.try_cast("bigint"))
        .otherwise(F.expr(f"try_cast(try_variant_get({variant}, '$', 'decimal(38,18)') AS BIGINT)"))
    )


def _as_float(text: Column) -> Column:
    """A metric's text as FLOAT; the JSON reader hands over numbers beyond DOUBLE as a quoted Infinity."""
    return F.when(text == '"Infinity"', F.lit("Infinity")).when(text == '"-Infinity"', F.lit("-Infinity")).otherwise(text).try_cast("float")


def last_wins(metrics: Column) -> Column:
    """Drop earlier entries of a repeated key, keeping the last one (maps from JSON may repeat keys)."""
    keys = F.map_keys(metrics)
    reversed_entries = F.reverse(F.map_entries(metrics))
    reversed_keys = F.reverse(keys)
    deduped = F.map_from_entries(
        F.filter(reversed_entries, lambda e, i: F.array_position(reversed_keys, e["key"]) == i + 1)
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(metrics), metrics).otherwise(deduped)


def classify_fragments(records: DataFrame, keep_metrics: tuple[str, ...] | None = None) -> DataFrame:
    """Add `reason` (null when accepted), `idContainer`, `timestamp` and `metrics` to `records`.

    The typed columns are meaningful only where `reason` is null. `keep_metrics` prunes the typed
    map to the given names after every value has been validated; jobs that read only a few names
    use it so the rest never reaches a shuffle.

    The JSON is parsed inside an `inline` generator on purpose: a filter on the outcome cannot be
    pushed below a generator whose output it reads, so Catalyst does not copy the parse into the
    filter condition, and each record is parsed once.
    """
    parsed_struct = F.struct(
        F.from_json(F.col("value"), _FRAGMENT_SCHEMA, _STRICT_JSON).alias("_p"),
        F.json_object_keys(F.col("value")).alias("_k"),
    )
    parsed = records.select("*", F.inline(F.array(parsed_struct)))
    reparsed = F.from_json(F.col("value"), _METRICS_TEXT_SCHEMA, _STRICT_JSON)
    typed = parsed.withColumns(
        {
            "_idt": F.expr("schema_of_variant(_p.idContainer)"),
            "_tst": F.expr("schema_of_variant(_p.timestamp)"),
            "_syntax_ok": F.col("_p").isNotNull()
            & F.col("_k").isNotNull()
            & (F.col("_p._corrupt").isNull() | reparsed["_corrupt"].isNull()),
        }
    )
    ts_long = _truncated("_p.timestamp", "_tst")
    metrics_text = F.col("_p.metrics")
    bad_metric_value = F.exists(
        F.map_values(metrics_text), lambda v: v.isNotNull() & _as_float(v).isNull()
    )
    unknown_field = F.exists(F.col("_k"), lambda k: ~k.isin(*FIELDS))
    id_missing = F.col("_p.idContainer").isNull() | F.expr("is_variant_null(_p.idContainer)")
    ts_missing = F.col("_p.timestamp").isNull() | F.expr("is_variant_null(_p.timestamp)")
    metrics_null = (
        F.array_contains(F.col("_k"), "metrics") & metrics_text.isNull() & F.col("_p._corrupt").isNull()
    )
    wrong_type = (
        ~_numeric_or_text("_idt")
        | ~_numeric_or_text("_tst")
        | ts_long.isNull()
        | F.col("_p._corrupt").isNotNull()
        | bad_metric_value
    )
    reason = (
        F.when(F.col("value").isNull() | (F.trim(F.col("value"), F.lit(_BLANK)) == "null"), "missing_value")
        .when(~F.col("_syntax_ok"), "malformed")
        .when(unknown_field, "unknown_field")
        .when(id_missing | ts_missing | metrics_null, "missing_value")
        .when(wrong_type, "wrong_type")
    )
    id_text = F.when(
        F.col("_idt") == "STRING", F.expr("variant_get(_p.idContainer, '$', 'string')")
    ).otherwise(F.coalesce(F.nullif(_number_as_written(F.col("value")), F.lit("")), F.expr("variant_get(_p.idContainer, '$', 'string')")))
    metrics_typed = metrics_text
    if keep_metrics is not None:
        names = list(keep_metrics)
        metrics_typed = F.map_filter(metrics_typed, lambda k, v: k.isin(*names))
    metrics_typed = F.transform_values(metrics_typed, lambda k, v: _as_float(v))
    empty = F.create_map().cast("map<string,float>")
    return (
        typed.withColumns(
            {
                "reason": reason,
                "idContainer": id_text,
                "timestamp": ts_long,
                "_m": F.coalesce(metrics_typed, empty),
            }
        )
        .withColumn("metrics", last_wins(F.col("_m")))
        .drop("_p", "_k", "_idt", "_tst", "_syntax_ok", "_m")
    )
