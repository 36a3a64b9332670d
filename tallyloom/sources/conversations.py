"""Support conversations from JSON exports as one message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.versions import distinct_by_key
from tallyloom.sources.json_files import read_json_rows
from tallyloom.sources.schemas import SHOP_SCHEMAS


def import_conversations(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per message of the tickets in the JSON files at ``path``.

    Files may hold an array of tickets or a ticket per line.  A ticket that several
    files hold counts once.  Texts stay as they are; tickets without messages give no row.
    """
    schema = SHOP_SCHEMAS["support_tickets"]
    tickets = read_json_rows(spark, path, type(schema)([schema["ticket_id"], schema["messages"]]))
    messages = distinct_by_key(tickets, ["ticket_id"]).select("ticket_id", F.posexplode("messages").alias("pos", "message"))
    return messages.select("ticket_id", (F.col("pos") + 1).cast("int").alias("position"), "message.sender", "message.body", "message.timestamp")
