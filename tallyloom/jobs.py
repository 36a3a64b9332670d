"""One function per query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a shop dataset folder (one Parquet file or folder per table).
Jobs that write tables (reconciliation, quarantine, feature export, stream
and merge state) write under a new folder in the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.operators import ranking
from tallyloom.plans.features import history, lineage, parts, sentiment, table
from tallyloom.plans.finance import acquisition, bank_categories, cash, customers, demand, purchasing, recommendations, replenishment, reports, segments
from tallyloom.plans.modeling import estimator, prepare, refund_risk, supervised
from tallyloom.plans.reconcile import masters, rules
from tallyloom.plans.reconcile.summary import reconcile
from tallyloom.plans.support import bot_ready, mood
from tallyloom.session import run_folder, stored
from tallyloom.sources import profile
from tallyloom.sources.dataset import MissingTable, open_dataset
from tallyloom.streaming import orders, refund_scores, sales, stock


def _ds(spark: SparkSession, data_dir: str):
    return open_dataset(spark, data_dir)


# Reconciliation -------------------------------------------------------------

def order_subtotal_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.order_subtotal_breaks(_ds(spark, data_dir))


def order_total_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.order_total_breaks(_ds(spark, data_dir))


def customer_total_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.customer_total_breaks(_ds(spark, data_dir))


def sale_movement_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.sale_movement_breaks(_ds(spark, data_dir))


def receipt_movement_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.receipt_movement_breaks(_ds(spark, data_dir))


def return_movement_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.return_movement_breaks(_ds(spark, data_dir))


def refunds_vs_bank_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.refunds_vs_bank_monthly(_ds(spark, data_dir))


def refunds_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.refunds_before_order(_ds(spark, data_dir))


def stock_level_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.stock_level_breaks(_ds(spark, data_dir))


def google_spend_vs_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.google_spend_vs_bank(_ds(spark, data_dir))


def meta_spend_vs_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.meta_spend_vs_bank(_ds(spark, data_dir))


def utm_orphan_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.utm_orphan_campaigns(_ds(spark, data_dir))


def months_without_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.months_without_subscription(_ds(spark, data_dir))


def po_payments_vs_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.po_payments_vs_bank(_ds(spark, data_dir))


def bank_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.bank_balance_breaks(_ds(spark, data_dir))


def bank_closing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.bank_closing_check(_ds(spark, data_dir))


def net_sales_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.net_sales_check(_ds(spark, data_dir))


def cogs_missing_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.cogs_missing_cost(_ds(spark, data_dir))


def inventory_value_missing_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.inventory_value_missing_cost(_ds(spark, data_dir))


def ticket_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.ticket_orphan_keys(_ds(spark, data_dir))


def converting_campaigns_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.converting_campaigns_without_orders(_ds(spark, data_dir))


def refund_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.refund_units(_ds(spark, data_dir).table("refunds"))


def subtotal_break_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.subtotal_break_examples(_ds(spark, data_dir))


def reconcile_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rules; violations and summary written under a new shared folder."""
    return reconcile(_ds(spark, data_dir), run_folder(spark, "reconcile_shop"))


# Sources ----------------------------------------------------------------------

def open_shop_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.open_shop_dataset(_ds(spark, data_dir))


def validate_money_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of unreadable money text; typed tables written beside it."""
    return profile.write_money_quarantine(_ds(spark, data_dir), run_folder(spark, "validate_money_text"))


# Finance ----------------------------------------------------------------------

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue(_ds(spark, data_dir))


def cash_pnl_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cash_pnl_monthly(_ds(spark, data_dir))


def accrual_pnl_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.accrual_pnl_monthly(_ds(spark, data_dir))


def implied_payment_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.implied_payment_fees(_ds(spark, data_dir))


def campaign_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaign_return(_ds(spark, data_dir))


def campaign_daily_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaign_daily_attribution(_ds(spark, data_dir))


def monthly_cogs_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_cogs_by_variant(_ds(spark, data_dir))


def bank_category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bank_category_flags(_ds(spark, data_dir))


def known_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.known_campaigns(_ds(spark, data_dir))


def variant_landed_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.variant_landed_costs(_ds(spark, data_dir))


def approx_monthly_median_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_monthly_median_order(_ds(spark, data_dir))


def discount_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_code_usage(_ds(spark, data_dir))


def email_attributed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.email_attributed_orders(_ds(spark, data_dir))


def cost_of_goods_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_of_goods_sold(_ds(spark, data_dir))


def inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inventory_value(_ds(spark, data_dir))


def accounts_payable(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.accounts_payable(_ds(spark, data_dir))


# Features ---------------------------------------------------------------------

def first_refund_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return parts.first_refund_per_order(_ds(spark, data_dir))


def variant_stock_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return parts.variant_stock_features(_ds(spark, data_dir))


def customer_email_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return parts.customer_email_features(_ds(spark, data_dir))


def ticket_conversation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return parts.ticket_conversation_features(_ds(spark, data_dir))


def order_support_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return parts.order_support_features(_ds(spark, data_dir))


def customer_address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return parts.customer_address_features(_ds(spark, data_dir))


def order_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return parts.order_derived_features(_ds(spark, data_dir))


def supplier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return parts.supplier_features(_ds(spark, data_dir))


def lead_time_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return parts.lead_time_median(_ds(spark, data_dir))


def line_margin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return parts.line_margin_features(_ds(spark, data_dir))


def ads_daily_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return parts.ads_daily_by_campaign(_ds(spark, data_dir))


def line_ad_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return parts.line_ad_features(_ds(spark, data_dir))


def line_catalog_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return parts.line_catalog_features(_ds(spark, data_dir))


def line_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return parts.line_customer_features(_ds(spark, data_dir))


# Target preparation -------------------------------------------------------------

def infer_target_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task of each candidate target column (binary, classification or regression)."""
    ds = _ds(spark, data_dir)
    orders = ds.orders("financial_status", "total_price")
    tickets = ds.table("support_tickets")
    customers = ds.table("shop_customers")
    return prepare.infer_tasks([
        ("shop_orders", "financial_status", orders), ("shop_orders", "total_price", orders),
        ("support_tickets", "resolved_by", tickets), ("support_tickets", "category", tickets),
        ("support_tickets", "satisfaction_rating", tickets),
        ("support_tickets", "resolution_time_minutes", tickets),
        ("shop_customers", "orders_count", customers), ("shop_customers", "accepts_marketing", customers),
    ])


CUSTOMER_CATEGORIES = ("acquisition_source", "default_country", "gender_segment_affinity", "city")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies of customer attributes with codes in code-point order."""
    return prepare.category_vocabularies(_ds(spark, data_dir).table("shop_customers"), CUSTOMER_CATEGORIES)


def standardize_customer_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-imputed, population z-scored order count and total spent per customer."""
    return prepare.standardize(_ds(spark, data_dir).table("shop_customers"), "customer_id",
                               ["orders_count", "total_spent"])


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, stratified holdout of current orders by financial status."""
    o = _ds(spark, data_dir).orders("financial_status").select(
        "order_id", F.col("financial_status").alias("label"))
    return ranking.split_holdout(spark, o, "order_id", "label", seed=42)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count and share of every support ticket column."""
    return prepare.profile_columns(_ds(spark, data_dir).table("support_tickets"))


def subset_orders(spark: SparkSession, data_dir: str, expression: str = "financial_status=refunded") -> DataFrame:
    """Current orders matching a 'column=value' filter, all order columns kept."""
    orders = _ds(spark, data_dir).orders()
    return prepare.subset_rows(orders, expression)


def ticket_sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment of customer messages per ticket: mean, minimum, share negative."""
    return sentiment.ticket_sentiment_features(_ds(spark, data_dir).table("support_tickets"))


def build_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide per-line feature table, written as Parquet under a new shared folder."""
    return table.write_line_features(_ds(spark, data_dir), run_folder(spark, "line_features") + "/features")


def target_training_rows(spark: SparkSession, data_dir: str, target: str = "size_issue") -> DataFrame:
    """Feature rows relevant to ``target`` with the columns that leak it dropped."""
    return prepare.rows_for_target(table.build_line_features(_ds(spark, data_dir)), target)


# Models -------------------------------------------------------------------------

def predict_has_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout order lines scored for whether their order gets refunded."""
    return supervised.predict_has_refund(_ds(spark, data_dir))


def predict_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout orders with actual and predicted total price."""
    return supervised.predict_order_total(_ds(spark, data_dir))


def predict_size_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout refunds scored for whether the reason is a size problem."""
    return supervised.predict_size_issue(_ds(spark, data_dir))


# Network models -------------------------------------------------------------------

DEFAULT_TARGETS = ("has_refund", "satisfaction_rating", "total_price", "product_type", "resolved_by",
                   "resolution_time_minutes", "damaged_in_transit", "size_issue", "delivery_delay_days",
                   "variant_return_rate", "city")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, stored once so that every training pass reads it directly.

    The ids of each line's order, variant and customer are no features; they say what is held out
    together.  The lines of a guest's order count as a customer of their own.
    """
    ds = _ds(spark, data_dir)
    owners = (ds.lines().select("line_item_id", "order_id", "variant_id").join(ds.orders("customer_id").select("order_id", "customer_id"), "order_id", "left")
              .withColumn("customer_id", F.coalesce(F.col("customer_id").cast("string"), F.concat(F.lit("order "), "order_id"))))
    return stored(table.build_line_features(ds).join(owners, "line_item_id"), "features")


def _train(spark: SparkSession, features: DataFrame, target: str, **settings) -> estimator.TrainedModel:
    """Train for ``target``; what is held out depends on whose value it is."""
    group = lineage.holdout_key(target)
    others = {"order_id", *lineage.HOLDOUT_KEYS.values()} - {group}
    return estimator.train_target(spark, features.drop(*others), target, group=group, **settings)


# Targets with few labelled rows learn from smaller batches.
SMALL_BATCHES = {"satisfaction_rating": 64}
AT_ONCE = 4  # targets trained side by side, so that one's short jobs and planning don't leave cores idle


def _train_all(spark: SparkSession, features: DataFrame, targets: Sequence[str], **settings) -> list[estimator.TrainedModel | estimator.ConstantTarget]:
    """A model per target in the order given, or for a constant target the error that says so."""
    def train(target: str) -> estimator.TrainedModel | estimator.ConstantTarget:
        try:
            return _train(spark, features, target, batch_size=SMALL_BATCHES.get(target, 512), **settings)
        except estimator.ConstantTarget as err:
            return err

    with ThreadPoolExecutor(AT_ONCE) as pool:
        return list(pool.map(train, targets))


def _summary_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    out = [(r.get("target"), r.get("task"), r.get("status", "ok"), r.get("train_rows"), r.get("holdout_rows"),
            r.get("epochs_run"), r.get("metric"), None if r.get("value") is None else float(r["value"]),
            r.get("detail")) for r in rows]
    return spark.createDataFrame(out, "target string, task string, status string, train_rows bigint, "
                                      "holdout_rows bigint, epochs_run int, metric string, value double, "
                                      "detail string")


def train_target_model(spark: SparkSession, data_dir: str, target: str = "has_refund",
                       epochs: int = 50) -> DataFrame:
    """Train the network for ``target``, save it, and return its summary with top features."""
    model = _train(spark, _features(spark, data_dir), target, epochs=epochs)
    path = run_folder(spark, "models") + f"/{target}"
    estimator.save_model(spark, model, path)
    top = ", ".join(name for name, _ in model.importance[:5])
    return _summary_frame(spark, [{**model.summary, "detail": f"model={path}; top={top}"}])


def evaluate_default_targets(spark: SparkSession, data_dir: str, epochs: int = 30) -> DataFrame:
    """Train and evaluate the eleven default targets on one feature table, one row each."""
    models = _train_all(spark, _features(spark, data_dir), DEFAULT_TARGETS, epochs=epochs, with_importance=False)
    rows = [{"target": target, "status": "constant", "detail": str(model)} if isinstance(model, estimator.ConstantTarget) else model.summary
            for target, model in zip(DEFAULT_TARGETS, models)]
    return _summary_frame(spark, rows)


def permutation_importance(spark: SparkSession, data_dir: str, target: str = "has_refund",
                           epochs: int = 50) -> DataFrame:
    """Features ranked by how much shuffling each raises the holdout loss of the ``target`` model."""
    model = _train(spark, _features(spark, data_dir), target, epochs=epochs)
    return estimator.importance_frame(spark, model)


def top_feature_insights(spark: SparkSession, data_dir: str, targets: tuple[str, ...] | None = None,
                         epochs: int = 30) -> DataFrame:
    """Top three features per target and one sentence naming them, for all default targets unless given."""
    models = _train_all(spark, _features(spark, data_dir), targets or DEFAULT_TARGETS, epochs=epochs)
    frames = [estimator.importance_frame(spark, model) for model in models if not isinstance(model, estimator.ConstantTarget)]
    importance = frames[0]
    for f in frames[1:]:
        importance = importance.unionByName(f)
    return estimator.insight_lines(importance)


BRIEF_FEATURES = ("product_type", "option1_value", "quantity", "price", "utm_source", "acquisition_source")


def recommendation_briefs(spark: SparkSession, data_dir: str, target: str = "has_refund",
                          epochs: int = 50) -> DataFrame:
    """A text brief per scored feature row: prediction, supplied features and top drivers."""
    features = _features(spark, data_dir)
    model = _train(spark, features, target, epochs=epochs)
    requests = features.select(F.col("line_item_id").alias("request_id"),
                               F.to_json(F.struct(*table.FEATURES)).alias("request"))
    scored = estimator.score_requests(requests, model).withColumnRenamed("request_id", "line_item_id")
    scored = scored.join(features.select("line_item_id", *BRIEF_FEATURES), "line_item_id")
    return estimator.recommendation_briefs(scored, list(BRIEF_FEATURES), estimator.importance_frame(spark, model),
                                           target, model.encoding.task)


# Master tables, customers and splits --------------------------------------------------

def discount_code_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return masters.discount_code_breaks(_ds(spark, data_dir))


def email_campaign_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return masters.email_campaign_breaks(_ds(spark, data_dir))


def supplier_terms_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return masters.supplier_terms_breaks(_ds(spark, data_dir))


def order_discount_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return masters.order_discount_terms(_ds(spark, data_dir))


def reconcile_added_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks of the master tables, added to one run of the built-in rules; a row per added rule."""
    out = run_folder(spark, "reconcile")
    summary = reconcile(_ds(spark, data_dir), out, added=masters.MASTER_RULES)
    errors = spark.read.schema("rule_id string, error string").parquet(f"{out}/errors")
    added = summary.where(F.col("rule_id").isin([rule.rule_id for rule in masters.MASTER_RULES])).join(errors, "rule_id", "left")
    failed = F.max(F.col("status") == "FAIL").over(Window.partitionBy(F.lit(1)))  # a row per rule
    return added.select("rule_id", "status", "violations", "error", (~failed).alias("overall_pass"))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_cohorts(_ds(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.products_bought_together(_ds(spark, data_dir))


def purchase_order_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchasing.purchase_order_payback(_ds(spark, data_dir))


def categorise_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bank ledger with its category column filled; returns each transaction's category."""
    path = run_folder(spark, "bank_categories") + "/ledger"
    bank_categories.categorise_bank(_ds(spark, data_dir).table("bank_transactions")).write.parquet(path)
    return spark.read.parquet(path).select("transaction_id", "category", "holdout")


def forecast_variant_demand(spark: SparkSession, data_dir: str, checked_from: datetime.date = datetime.date(2026, 5, 4),
                            next_from: datetime.date = datetime.date(2026, 6, 1)) -> DataFrame:
    """Check four weeks of forecasts against sales, then write the forecast for the weeks to come."""
    ds = _ds(spark, data_dir)
    ahead = demand.forecast_units(demand.daily_units(ds), ds.table("product_variants"), next_from)
    ahead.write.parquet(run_folder(spark, "demand_forecast") + "/weeks")
    return demand.compare_forecast(ds, checked_from)


def segment_customers(spark: SparkSession, data_dir: str, as_of: datetime.date = datetime.date(2026, 6, 1)) -> DataFrame:
    return segments.segment_customers(_ds(spark, data_dir), as_of)


def reorder_plan(spark: SparkSession, data_dir: str, last_day: datetime.date = datetime.date(2026, 5, 31)) -> DataFrame:
    return replenishment.reorder_plan(_ds(spark, data_dir), last_day)


def stockout_losses(spark: SparkSession, data_dir: str, last_day: datetime.date = datetime.date(2026, 5, 31)) -> DataFrame:
    return replenishment.stockout_losses(_ds(spark, data_dir), last_day)


def line_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write what was known of each line's customer and variant when it was ordered, and return that table."""
    path = run_folder(spark, "line_history") + "/features"
    history.line_history_features(_ds(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def acquisition_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition.acquisition_payback(_ds(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations.recommend_products(_ds(spark, data_dir))


def forecast_cash(spark: SparkSession, data_dir: str, first: datetime.date = datetime.date(2025, 6, 1),
                  next_month: datetime.date = datetime.date(2026, 6, 1)) -> DataFrame:
    """Check forecasts of past months against the bank, then write the forecast of ``next_month``."""
    ds = _ds(spark, data_dir)
    ahead = cash.forecast_cash(ds, next_month, next_month).drop("actual_net")
    ahead.write.parquet(run_folder(spark, "cash_forecast") + "/month")
    return cash.forecast_cash(ds, first, next_month - datetime.timedelta(days=1))


def bot_ready_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return bot_ready.bot_ready_tickets(_ds(spark, data_dir))


def learn_ticket_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return mood.learn_ticket_sentiment(_ds(spark, data_dir).table("support_tickets"))


def split_lines_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines labelled by whether their order was refunded, with whole orders held out."""
    ds = _ds(spark, data_dir)
    refunded = ds.table("refunds").select("order_id").distinct().withColumn("refunded", F.lit(1))
    lines = ds.lines().select("line_item_id", "order_id").join(refunded, "order_id", "left").select(
        "line_item_id", "order_id", F.coalesce("refunded", F.lit(0)).alias("label"))
    return ranking.split_groups(spark, lines, "order_id", "label").select("line_item_id", "order_id", "label", "holdout")


# Incremental jobs -------------------------------------------------------------------

def _stream_source(spark: SparkSession, data_dir: str, table_name: str) -> tuple[str, str]:
    """Folder and file pattern of a table to stream; the table may be a file or a folder in any store."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for name in (f"{table_name}.parquet", table_name):
        path = hadoop.Path(f"{data_dir.rstrip('/')}/{name}")
        store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if store.exists(path):
            return (str(path), "*.parquet") if store.getFileStatus(path).isDirectory() else (data_dir, name)
    raise MissingTable(table_name)


def stock_movement_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements that arrived after later-dated movements of the same variant and location."""
    return stock.late_movements(_ds(spark, data_dir).table("stock_movements"))


def stream_variant_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock per variant and location maintained from the movements read as a stream."""
    run = run_folder(spark, "stream_variant_stock")
    source, pattern = _stream_source(spark, data_dir, "stock_movements")
    return stock.run_stock_stream(spark, source, f"{run}/table", f"{run}/checkpoint", file_glob=pattern)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales by payment status maintained from the order versions read as a stream."""
    run = run_folder(spark, "stream_daily_sales")
    source, pattern = _stream_source(spark, data_dir, "shop_orders")
    return sales.run_daily_sales(spark, source, f"{run}/table", f"{run}/checkpoint", file_glob=pattern)


def upsert_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders merged from the re-sent order versions into a stored table.

    A rerun leaves the table unchanged.
    """
    table_dir = run_folder(spark, "current_orders")
    raw = _ds(spark, data_dir).table("shop_orders")
    return orders.merge_order_versions(spark, raw, table_dir)


def score_order_stream(spark: SparkSession, data_dir: str, since: datetime.date = datetime.date(2026, 1, 1)) -> DataFrame:
    """Refund risk of the orders from ``since`` on, read as a stream, beside whether they were refunded.

    The model learns from what happened before ``since`` and is saved and loaded again.  It also scores
    the same orders at once; if any probability differs, the job fails.
    """
    ds = _ds(spark, data_dir)
    run = run_folder(spark, "score_order_stream")
    refund_risk.train_refund_risk(ds, since).save(f"{run}/model")
    model = PipelineModel.load(f"{run}/model")
    source, pattern = _stream_source(spark, data_dir, "shop_orders")
    scored = refund_scores.run_refund_scores(ds, model, source, f"{run}/scores", f"{run}/checkpoint", since, file_glob=pattern)

    new_orders = ds.orders(*refund_risk.ORDER_COLUMNS).where(F.col("created_at") >= F.lit(since))
    at_once = refund_risk.refund_probability(ds, model, new_orders).select("order_id", F.col("probability").alias("at_once"))
    differing = scored.join(at_once, "order_id", "full").where(~F.col("probability").eqNullSafe(F.col("at_once"))).count()
    if differing:
        raise RuntimeError(f"{differing} orders are scored otherwise in the stream than at once")
    refunded = ds.table("refunds").select("order_id").distinct().withColumn("label", F.lit(1))
    return scored.join(refunded, "order_id", "left").select("order_id", F.coalesce("label", F.lit(0)).alias("label"), "probability")
