"""tallyloom: Spark jobs for an online shop's books, features and models.

The package reconciles orders, refunds, stock, purchasing, advertising and bank
ledgers to the penny; derives a wide per-line feature table from the same raw
exports; and prepares, trains, evaluates and applies models for any column of
that table.  Every job is a DataFrame plan, so Spark partitions, shuffles and
optimises the work.

Layout:

* ``sources``   declared schemas, the dataset opener, money-text quarantine.
* ``functions`` column expressions (money text, text cleaning, calendar, flags).
* ``operators`` reusable DataFrame operators (latest versions, ordered picks,
  blocked running sums and lags, exact quantiles, seeded ranking and splits).
* ``plans``     the queries: reconciliation rules, finance reports, features,
  evaluation metrics, target preparation and models.
* ``streaming`` the incremental jobs: stock per variant from a movement stream
  and the idempotent merge of re-sent order versions.
* ``jobs``      one function per query taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
