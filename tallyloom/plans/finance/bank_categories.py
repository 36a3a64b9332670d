"""Categories for bank transactions, learned from those whose class the bank's export states."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.money import parse_money
from tallyloom.functions.text import strip_ws
from tallyloom.operators.ranking import seeded_hash

UNKNOWN = "OTHER"


def _signs(letters: int = 3):
    """What the classifier sees of a row: letter runs of its texts, and the sign and size of its amount."""
    text = lambda c: F.concat(F.lit(" "), F.lower(strip_ws(F.coalesce(F.col(c), F.lit("")))), F.lit(" "))
    runs = lambda c: F.transform(F.sequence(F.lit(1), F.greatest(F.length(text(c)) - letters + 1, F.lit(1))),
                                 lambda i: F.concat(F.lit(f"{c}:"), F.substring(text(c), i, F.lit(letters))))
    amount = parse_money("amount_gbp").cast("double")
    size = F.concat_ws(":", F.lit("amount"), F.signum(amount).cast("int").cast("string"), F.floor(F.log2(F.abs(amount) + 1)).cast("string"))
    return F.concat(F.array_distinct(F.concat(runs("description"), runs("counterparty"))), F.array(size))


def categorise_bank(ledger: DataFrame, seed: int = 42) -> DataFrame:
    """The ledger with ``category`` filled for every row, and ``holdout``.

    A logistic regression on hashed letter runs learns the class from the rows whose
    ``raw_category`` is not ``OTHER``, but for a fifth of them, held out by transaction id to
    measure it.  Spark fits it with one pass over the partitions a step.  Letter case and
    white space around texts make no difference.  Without any class to learn, categories stay null.
    """
    seen = ledger.withColumn("signs", _signs())
    labelled = F.col("raw_category") != UNKNOWN
    held_out = F.coalesce(labelled & (F.pmod(seeded_hash("transaction_id", seed), F.lit(5)) == 0), F.lit(False))
    learn = seen.where(labelled & ~held_out).select("raw_category", "signs")
    if learn.isEmpty():
        return ledger.withColumn("category", F.lit(None).cast("string")).withColumn("holdout", held_out)
    classes = StringIndexer(inputCol="raw_category", outputCol="label").fit(learn)
    steps = [HashingTF(inputCol="signs", outputCol="features", numFeatures=1 << 13, binary=True),
             LogisticRegression(maxIter=40, regParam=1e-3, predictionCol="class"),
             IndexToString(inputCol="class", outputCol="predicted", labels=classes.labels)]
    model = Pipeline(stages=steps).fit(classes.transform(learn))
    return (model.transform(seen).withColumn("category", F.col("predicted")).withColumn("holdout", held_out)
            .select(*ledger.columns, *([] if "category" in ledger.columns else ["category"]), "holdout"))
