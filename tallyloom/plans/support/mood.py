"""The mood of customers' messages, by word weights learned from satisfaction ratings.

A fixed word list misses what a shop's own customers say.  Here a word weighs what the ratings of
the tickets that hold it lie above or below the mean.  Few tickets are rated, so a word's weight is
steadied by its neighbours: the words that stand beside it in any message, rated or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ranking import seeded_hash
from tallyloom.plans.features.sentiment import NEGATORS, tokens


def _message_words(messages: Column) -> Column:
    """Per customer message its words in order; one after a negation is a word of its own, as in ``not happy``."""
    said = F.transform(F.filter(messages, lambda m: m["sender"] == "customer"), lambda m: tokens(m["body"]))
    marked = lambda words: F.transform(words, lambda w, i: F.when(F.get(words, i - 1).isin(*NEGATORS), F.concat(F.lit("not "), w)).otherwise(w))
    return F.transform(said, marked)


def learn_word_weights(tickets: DataFrame, steadied_by: float = 5.0) -> DataFrame:
    """Word, weight in rating points and number of rated tickets, for every word of ``tickets`` (messages, satisfaction_rating).

    The neighbours' mean weight counts like ``steadied_by`` rated tickets of the word's own.
    """
    said = tickets.select(F.monotonically_increasing_id().alias("id"), F.nanvl("satisfaction_rating", F.lit(None)).alias("rating"), _message_words(F.col("messages")).alias("said"))
    mean = said.agg(F.avg("rating").alias("mean"))
    rated = said.where("rating is not null").select("rating", F.explode(F.array_distinct(F.flatten("said"))).alias("word"))
    own = (rated.groupBy("word").agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("tickets")).crossJoin(F.broadcast(mean))  # one row
           .select("word", "tickets", (F.col("total") - F.col("tickets") * F.col("mean")).alias("above")))
    beside = said.select(F.explode("said").alias("words")).select(F.explode(F.arrays_zip(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 1, F.lit(0))).alias("left"), F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))).alias("right"))).alias("pair"))
    counted = beside.groupBy("pair.left", "pair.right").agg(F.count(F.lit(1)).alias("times"))
    both_ways = counted.select(F.col("left").alias("word"), F.col("right").alias("other"), "times").unionByName(
        counted.select(F.col("right").alias("word"), F.col("left").alias("other"), "times"))
    steady = own.select(F.col("word").alias("other"), (F.col("above") / (F.col("tickets") + steadied_by)).alias("weight"))
    near = (both_ways.where("word <> other").join(steady, "other").groupBy("word")
            .agg((F.sum(F.col("weight") * F.col("times")) / F.sum("times")).alias("near")))
    none = F.lit(0.0)
    weight = (F.coalesce("above", none) + steadied_by * F.coalesce("near", none)) / (F.coalesce("tickets", F.lit(0)) + steadied_by)
    return own.join(near, "word", "full").select("word", weight.alias("weight"), F.coalesce("tickets", F.lit(0)).alias("rated_tickets"))


def score_mood(tickets: DataFrame, weights: DataFrame) -> DataFrame:
    """``tickets`` (ticket_id, messages) with ``mood``, the mean weight of their customers' words; 0 without any."""
    spread = tickets.select("ticket_id", F.explode(F.array_distinct(F.flatten(_message_words(F.col("messages"))))).alias("word"))
    moods = spread.join(weights, "word").groupBy("ticket_id").agg(F.avg("weight").alias("mood"))
    return tickets.join(moods, "ticket_id", "left").fillna(0.0, ["mood"])


def learn_ticket_sentiment(tickets: DataFrame, seed: int = 42) -> DataFrame:
    """The mood of every ticket, learned without the fifth of the tickets that ``held_out`` marks.

    Returns ticket_id, mood (rating points above or below the mean), satisfaction_rating and held_out,
    so that the moods of held-out tickets can be compared with their ratings.
    """
    marked = tickets.select("ticket_id", "satisfaction_rating", "messages", (F.pmod(seeded_hash("ticket_id", seed), F.lit(5)) == 0).alias("held_out"))
    learned = learn_word_weights(marked.where("not held_out"))
    return score_mood(marked, learned).select("ticket_id", "mood", F.nanvl("satisfaction_rating", F.lit(None)).alias("satisfaction_rating"), "held_out")
