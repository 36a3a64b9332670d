"""Support tickets that people answered though the bot has answered much the same question."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.dataset import ShopDataset

NO_WORD = r"[^\p{L}\p{M}\p{Nd}]+"


def ticket_questions(tickets: DataFrame) -> DataFrame:
    """``tickets`` with ``words``, the different words of the first customer message that has any; others are left out."""
    words = lambda body: F.array_sort(F.array_distinct(F.filter(F.split(F.lower(F.upper(body)), NO_WORD), lambda w: w != "")))
    said = F.filter("messages", lambda m: (m["sender"] == "customer") & m["body"].rlike(r"[\p{L}\p{M}\p{Nd}]"))
    return tickets.withColumn("words", words(F.get(said, 0)["body"])).where("size(words) > 0")


def closest_questions(asked: DataFrame, known: DataFrame, least: float = 0.5) -> DataFrame:
    """Per word set of ``asked`` (words) the closest one of ``known`` (words, ticket_id), by shared words over all words.

    Two sets this alike must share one of their rarest words: all but ``least`` of a set's words, and
    one more.  So they meet only under those, and common words bring no pairs together.  Equal
    questions are one row on either side, however many tickets ask them.
    """
    sets = asked.select("words", F.lit(False).alias("is_known")).unionByName(known.select("words", F.lit(True).alias("is_known")))
    spread = sets.select("words", "is_known", F.explode("words").alias("word"))
    counts = spread.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ordered = spread.join(counts, "word").groupBy("is_known", "words").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("rarest"))
    telling = F.size("rarest") - F.ceil(F.size("rarest") * F.lit(least)).cast("int") + 1
    keyed = ordered.select("is_known", "words", F.explode(F.slice("rarest", F.lit(1), telling)).alias("key")).select("is_known", "words", "key.word")
    side = lambda is_known, name: keyed.where(F.col("is_known") == is_known).select("word", F.col("words").alias(name))
    smaller, larger = F.least(F.size("words"), F.size("other")), F.greatest(F.size("words"), F.size("other"))
    pairs = side(False, "words").join(side(True, "other"), "word").where(smaller >= larger * least).select("words", "other").distinct()
    shared = F.size(F.array_intersect("words", "other"))
    alike = pairs.withColumn("similarity", shared / (F.size("words") + F.size("other") - shared)).where(F.col("similarity") >= least)
    return (alike.join(known.withColumnRenamed("words", "other"), "other").groupBy("words")
            .agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "ticket_id")).alias("best"))
            .select("words", (-F.col("best.distance")).alias("similarity"), F.col("best.ticket_id").alias("bot_ticket_id")))


def bot_ready_tickets(ds: ShopDataset) -> DataFrame:
    """Tickets answered by people, with the closest question that the bot answered and whether order or product data exist."""
    questions = ticket_questions(ds.table("support_tickets").select("ticket_id", "resolved_by", "related_order_id", "related_product_id", "messages"))
    people = questions.where("resolved_by = 'human'").drop("messages")
    bot = questions.where("resolved_by = 'bot'").groupBy("words").agg(F.min("ticket_id").alias("ticket_id"))
    known = lambda table, key, name: ds.table(table).select(F.col(key).alias(name)).distinct().withColumn(f"has_{name}", F.lit(True))
    facts = (people.join(closest_questions(people.select("words").distinct(), bot), "words", "left")
             .join(known("shop_orders", "order_id", "related_order_id"), "related_order_id", "left")
             .join(known("product_variants", "product_id", "related_product_id"), "related_product_id", "left"))
    has_data = F.coalesce("has_related_order_id", "has_related_product_id", F.lit(False))
    return facts.select("ticket_id", "similarity", "bot_ticket_id", has_data.alias("has_data"), (F.col("similarity").isNotNull() & has_data).alias("bot_ready"))
