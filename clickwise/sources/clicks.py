"""Click messages: JSON values of a message log decoded into typed clicks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.parsing import iso_seconds_to_epoch_ms

CLICK_COLUMNS = ["msg_partition", "msg_offset", "client_id", "ts_ms", "topic", "page"]
QUARANTINE_COLUMNS = ["msg_partition", "msg_offset", "arrival_ts", "value", "reject_reason"]


def decode_click_messages(log: DataFrame) -> DataFrame:
    """Decode each message value into a typed click, or the reason why it is none.

    Works on batch and streaming frames alike.  A message is accepted when its value is
    a JSON object with string ``client_id``, ``url.topic`` and ``url.page`` and a
    ``timestamp`` of the form ``Y-M-DTh:m:s`` naming a real UTC time.  Text is kept
    exactly as sent; repeated deliveries stay separate clicks.
    """
    parsed = log.select("msg_partition", "msg_offset", "arrival_ts", "value", one_json_value("value").alias("json"))
    return with_click_fields(parsed).drop("json")


def with_click_fields(parsed: DataFrame) -> DataFrame:
    """Rows with a parsed click ``json``, and its client_id, ts_ms, topic, page and reject_reason.

    The first rule that fails gives the reason.  The fields come out of a generator, so each is read
    once however often later steps refer to it.
    """
    fields = {"client_id": json_text("json", "client_id"), "ts_ms": iso_seconds_to_epoch_ms(json_text("json", "timestamp")),
              "topic": json_text("json", "url.topic"), "page": json_text("json", "url.page")}
    read = parsed.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in fields.items()]))))
    there = {name: F.col(name).isNotNull() for name in fields}
    reason = first_failure("json", client_id=there["client_id"], url=there["topic"] & there["page"], timestamp=there["ts_ms"])
    return read.withColumn("reject_reason", reason)


def one_json_value(text: str) -> Column:
    """The value of a text column that is exactly one JSON value, as a variant; null for any other text.

    The text is read as the first element of an array whose second element is a hash of the text.  If
    the text closes that array early or holds more than one value, the hash isn't found in its place.
    Objects that name a field twice are not read.  The value comes out of a generator, because a
    filter on the fields of a projected one would be pushed down and parse again for each field.
    """
    marked = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    whole = f"if(try_variant_get(v, '$[1]', 'bigint') = xxhash64({text}), variant_get(v, '$[0]'), null)"
    return F.explode(F.expr(f"transform(array({marked}), v -> {whole})"))


def json_text(json: str, field: str) -> Column:
    """A field of a variant as text if it is a JSON string, else null."""
    found = f"variant_get({json}, '$.{field}')"
    return F.expr(f"if(schema_of_variant({found}) = 'STRING', variant_get({json}, '$.{field}', 'string'), null)")


def first_failure(json: str, **rules: Column) -> Column:
    """The name of the first rule that a parsed record breaks: ``not_object``, then the given ones; null if it keeps all."""
    failures = [F.when(~F.coalesce(F.expr(f"schema_of_variant({json}) like 'OBJECT%'"), F.lit(False)), F.lit("not_object"))]
    failures += [F.when(~kept, F.lit(name)) for name, kept in rules.items()]
    return F.when(~reduce(Column.__and__, rules.values()), F.coalesce(*failures))


def click_events(log: DataFrame) -> DataFrame:
    """Accepted clicks: msg_partition, msg_offset, client_id, ts_ms, topic, page."""
    return decode_click_messages(log).where(F.col("reject_reason").isNull()).select(*CLICK_COLUMNS)
