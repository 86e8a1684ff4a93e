"""The closed ticket contract, checked per message value in JVM expressions.

Spark's JSON readers are lenient (single quotes, NaN, text after the value,
numbers read as strings); its variant parser is strict except that it stops
after the first value.  A value is therefore parsed inside an array and inside
an object: whatever follows a first value breaks at least one of the two.

Error codes, in the order they are tested; a record gets the first that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ..schemas import TICKET_CATEGORIES, TICKET_FIELDS, TICKET_SCHEMA
from .text import col_of

ERROR_CODES = ("malformed", "not_object", "required", "additional", "type",
               "pattern", "min_length", "enum")

# Ticket ids: "T-" then ASCII letters or digits; one final line feed is tolerated.
_TICKET_ID = r"\AT-[A-Za-z0-9]+\n?\z"
_RFC3339 = r"\A\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})\z"
_MIN_LENGTH_FIELDS = ("customer", "subject", "body")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session's variant parser take the last value of a repeated key instead of refusing the text."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parsed_value(value) -> Column:
    """The value as a variant; null unless it is exactly one strict JSON value.

    Needs :func:`accept_repeated_keys` on the session.
    """
    text = col_of(value)
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_array.isNotNull(), F.variant_get(in_object, "$.v", "variant"))


def contract_error(parsed, check_date_time: bool = False) -> Column:
    """Error code of a value parsed by :func:`parsed_value`; null for a valid one."""
    parsed = col_of(parsed)
    kind = F.schema_of_variant(parsed)
    # The type of an object lists all its keys, so a ticket of six strings has exactly one type.
    ticket = "OBJECT<" + ", ".join(f"{name}: STRING" for name in sorted(TICKET_FIELDS)) + ">"
    fields = F.try_variant_get(parsed, "$", "map<string,variant>")
    keys = F.map_keys(fields)
    text = {name: F.try_variant_get(parsed, f"$.{name}", "string") for name in TICKET_FIELDS}
    wanted = F.array(*map(F.lit, TICKET_FIELDS))
    shape = (F.when(parsed.isNull(), "malformed")
             .when(~kind.startswith("OBJECT<"), "not_object")
             .when(F.size(F.array_except(wanted, keys)) > 0, "required")
             .when(F.size(keys) > len(TICKET_FIELDS), "additional")
             .otherwise("type"))
    content = (F.when(~text["ticket_id"].rlike(_TICKET_ID), "pattern")
               .when(F.least(*[F.length(text[name]) for name in _MIN_LENGTH_FIELDS]) < 1, "min_length")
               .when(~text["category"].isin(*TICKET_CATEGORIES), "enum"))
    if check_date_time:
        content = content.when(~text["created_at"].rlike(_RFC3339), "format")
    return F.when(kind == ticket, content).otherwise(shape)


def ticket_fields(value) -> Column:
    """The six ticket fields of a valid value as columns (last value of a repeated key).

    A generator, so that each value is parsed once and not once per field.
    """
    return F.inline(F.array(F.from_json(col_of(value), TICKET_SCHEMA)))
