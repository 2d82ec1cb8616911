"""Named jobs.

Each job takes a Spark session and the folder holding the raw exports
(one Parquet table per export, named as in :mod:`storelens.sources.schemas`)
and returns a DataFrame. Jobs that publish tables write them under a new
folder inside the cluster's shared folder (see
:func:`storelens.sources.sinks.shared_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.plans import alerts, baskets, behaviour, churn, drivers, forecast, grain, history, incremental, measures, mix, publish, quality, ranks, refresh, reports, stakeholders, timelines, totals
from storelens.plans import model as star
from storelens.plans.model import StarModel, model_from_exports
from storelens.sources.exports import Exports
from storelens.sources.sinks import OUTPUT_DIR_CONF, fresh_run_dir, write_table


def model(spark: SparkSession, export_dir: str) -> StarModel:
    return model_from_exports(spark, export_dir)


def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as its own table and return the stored table."""
    out = fresh_run_dir(spark, name)
    write_table(df, out, name)
    return spark.read.parquet(f"{out}/{name}")


# ---------------------------------------------------------------- loading and model

def load_raw_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rows and columns of every export read with its declared schema; the
    typed tables are staged in a new folder."""
    return publish.load_raw_exports(spark, Exports(spark, export_dir), fresh_run_dir(spark, "staging"))


def build_star_schema(spark: SparkSession, export_dir: str) -> DataFrame:
    """Publish the cleaned star schema and report each table's stored rows.

    With ``storelens.output.dir`` set, the tables are in its folder ``star`` and
    each run replaces those of the last."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    folder = f"{configured.rstrip('/')}/star" if configured else fresh_run_dir(spark, "star")
    return publish.build_star_schema(model(spark, export_dir), folder)


def refresh_star_schema(spark: SparkSession, export_dir: str, cutoff: str = "2024-12-31 23:59:59") -> DataFrame:
    """Publish the star schema as of ``cutoff``, bring it up to date with the
    orders and customers exported later, and report what changed in each table."""
    return refresh.refresh_star_schema(spark, Exports(spark, export_dir), fresh_run_dir(spark, "star"), cutoff)


def fact_orders(spark, export_dir):
    """Deduplicated order fact."""
    return model(spark, export_dir).fact_orders


def fact_order_items(spark, export_dir):
    """Order lines without invalid ones."""
    return model(spark, export_dir).fact_order_items


def fact_support_tickets(spark, export_dir):
    """Every ticket without its free-text notes."""
    return model(spark, export_dir).fact_support_tickets


def fact_marketing_campaigns(spark, export_dir):
    """Campaign fact, written as its own table."""
    return _published(spark, model(spark, export_dir).fact_marketing_campaigns, "fact_marketing_campaigns")


def fact_website_traffic(spark, export_dir):
    """Web traffic fact, written as its own table."""
    return _published(spark, model(spark, export_dir).fact_website_traffic, "fact_website_traffic")


def dim_customers(spark, export_dir):
    """Customer dimension."""
    return model(spark, export_dir).dim_customers


def dim_products(spark, export_dir):
    """Product dimension."""
    return model(spark, export_dir).dim_products


def dim_channel(spark, export_dir):
    """Channel dimension, written as its own table."""
    return _published(spark, model(spark, export_dir).dim_channel, "dim_channel")


def dim_date(spark, export_dir):
    """Date dimension over whole calendar years."""
    return model(spark, export_dir).dim_date


def quarantine_order_items(spark, export_dir):
    """Invalid order lines, written as their own table."""
    return _published(spark, model(spark, export_dir).quarantine_order_items, "quarantine_order_items")


def quarantine_products(spark, export_dir):
    """Products with invalid prices, written as their own table."""
    return _published(spark, model(spark, export_dir).quarantine_products, "quarantine_products")


def orphan_order_items(spark, export_dir):
    """Valid lines of missing orders, written as their own table."""
    return _published(spark, model(spark, export_dir).orphan_order_items, "orphan_order_items")


def orphan_tickets(spark, export_dir):
    """Tickets of missing orders, written as their own table."""
    return _published(spark, model(spark, export_dir).orphan_tickets, "orphan_tickets")


def order_delivery_buckets(spark, export_dir):
    return measures.order_delivery_buckets(model(spark, export_dir))


# ---------------------------------------------------------------- reports

def revenue_trend_mom(spark, export_dir):
    return reports.revenue_trend_mom(model(spark, export_dir))


def revenue_by_year(spark, export_dir):
    return reports.revenue_by_year(model(spark, export_dir))


def top_decile_customers(spark, export_dir):
    return reports.top_decile_customers(model(spark, export_dir))


def pareto_concentration(spark, export_dir):
    return reports.pareto_concentration(model(spark, export_dir))


def channel_value(spark, export_dir):
    return reports.channel_value(model(spark, export_dir))


def traffic_by_channel_device(spark, export_dir):
    return reports.traffic_by_channel_device(model(spark, export_dir))


def channel_cac_roas(spark, export_dir):
    return reports.channel_cac_roas(model(spark, export_dir))


def category_profitability(spark, export_dir):
    return reports.category_profitability(model(spark, export_dir))


def product_rank_gap(spark, export_dir):
    return reports.product_rank_gap(model(spark, export_dir))


def discount_erosion(spark, export_dir):
    return reports.discount_erosion(model(spark, export_dir))


def coupon_impact(spark, export_dir):
    return reports.coupon_impact(model(spark, export_dir))


def delivery_bucket_support(spark, export_dir):
    return reports.delivery_bucket_support(model(spark, export_dir))


def tickets_by_issue_type(spark, export_dir):
    return reports.tickets_by_issue_type(model(spark, export_dir))


def monthly_cancel_return(spark, export_dir):
    return reports.monthly_cancel_return(model(spark, export_dir))


def overall_cancel_return(spark, export_dir):
    return reports.overall_cancel_return(model(spark, export_dir))


def revenue_share_by_country(spark, export_dir):
    return reports.revenue_share_by_country(model(spark, export_dir))


def revenue_share_by_category(spark, export_dir):
    return reports.revenue_share_by_category(model(spark, export_dir))


# ---------------------------------------------------------------- measures

def aov_by_segment(spark, export_dir):
    return measures.aov_by_segment(model(spark, export_dir))


def revenue_measures_by_month(spark, export_dir):
    return measures.revenue_measures_by_month(model(spark, export_dir))


def revenue_3m_avg(spark, export_dir):
    return measures.revenue_3m_avg(model(spark, export_dir))


def unattributed_revenue_by_year(spark, export_dir):
    return measures.unattributed_revenue_by_year(model(spark, export_dir))


def customer_revenue_rank(spark, export_dir):
    return measures.customer_revenue_rank(model(spark, export_dir))


def customer_growth_by_year(spark, export_dir):
    return measures.customer_growth_by_year(model(spark, export_dir))


def orders_aov_yoy_by_year(spark, export_dir):
    return measures.orders_aov_yoy_by_year(model(spark, export_dir))


def latest_month_kpis(spark, export_dir):
    return measures.latest_month_kpis(model(spark, export_dir))


def measures_by_any_grain(spark, export_dir):
    """Every measure defined at any grain, by year and channel (see
    :func:`storelens.plans.grain.measures` for other groupings). The cleaned
    facts and dimensions are stored once first, since the evaluation reads
    each fact in several aggregations."""
    stored = publish.store_model(model(spark, export_dir), fresh_run_dir(spark, "star"))
    return grain.measures_by_any_grain(stored)


def rank_measures_by_year(spark, export_dir):
    """Customers and products ranked within each year and over all time."""
    return ranks.rank_measures_by_year(model(spark, export_dir))


def rank_measures_by_group(spark, export_dir):
    """Customers ranked within country, segment and channel; products within
    category, sub-category and brand."""
    return ranks.rank_measures_by_group(model(spark, export_dir))


def executive_measures_with_totals(spark, export_dir):
    """The executive page per month, per year and in total."""
    stored = publish.store_tables(model(spark, export_dir), fresh_run_dir(spark, "star"), ["fact_orders", "dim_customers"])
    return totals.executive_measures_with_totals(stored)


def dashboard_measures_with_totals(spark, export_dir):
    """The base measures of every dashboard page per quarter, per year and in
    total, one row per value."""
    stored = publish.store_model(model(spark, export_dir), fresh_run_dir(spark, "star"))
    return totals.dashboard_measures_with_totals(stored)


def churn_prediction(spark, export_dir):
    """Each customer's probability of placing no live order in the 90 days
    after the latest order date (logistic regression trained on the
    previous 90-day window)."""
    return churn.churn_prediction(model(spark, export_dir))


def churn_backtest(spark, export_dir):
    """Churn scores as of 90 days ago beside what happened since."""
    return churn.churn_backtest(model(spark, export_dir))


def marketing_mix_model(spark, export_dir):
    """Per channel: baseline monthly revenue, marginal return on spend and
    attributed revenue from a least-squares fit of monthly revenue of the
    channel's customers on its monthly spend."""
    return mix.marketing_mix_model(model(spark, export_dir))


def demand_forecast(spark, export_dir):
    """Units per product category for the three months after the latest
    order month, from a linear trend over the last twelve months."""
    return forecast.demand_forecast(model(spark, export_dir))


def demand_backtest(spark, export_dir):
    """Units sold per product in the last three months beside what the months
    before them let expect."""
    return forecast.demand_backtest(model(spark, export_dir))


def revenue_anomaly_alerts(spark, export_dir):
    """Days and months whose live revenue, cancellations or opened tickets
    lie three or more standard deviations from the previous 28 days or six
    months."""
    return alerts.revenue_anomaly_alerts(model(spark, export_dir))


def marketing_measures_by_channel(spark, export_dir):
    return measures.marketing_measures_by_channel(model(spark, export_dir))


def channel_measures_with_totals(spark, export_dir):
    return measures.channel_measures_with_totals(model(spark, export_dir))


def traffic_by_device(spark, export_dir):
    return measures.traffic_by_device(model(spark, export_dir))


def channel_cac_roas_yoy(spark, export_dir):
    return measures.channel_cac_roas_yoy(model(spark, export_dir))


def sessions_conversion_yoy_by_month(spark, export_dir):
    return measures.sessions_conversion_yoy_by_month(model(spark, export_dir))


def merch_measures_by_category(spark, export_dir):
    return measures.merch_measures_by_category(model(spark, export_dir))


def coupon_aov_by_year(spark, export_dir):
    return measures.coupon_aov_by_year(model(spark, export_dir))


def product_revenue_profit_rank(spark, export_dir):
    return measures.product_revenue_profit_rank(model(spark, export_dir))


def merch_category_yoy(spark, export_dir):
    return measures.merch_category_yoy(model(spark, export_dir))


def cx_rates_by_month(spark, export_dir):
    return measures.cx_rates_by_month(model(spark, export_dir))


def ticket_measures_by_issue_type(spark, export_dir):
    return measures.ticket_measures_by_issue_type(model(spark, export_dir))


def ticket_measures_by_month(spark, export_dir):
    return measures.ticket_measures_by_month(model(spark, export_dir))


def cx_delivery_measures(spark, export_dir):
    return measures.cx_delivery_measures(model(spark, export_dir))


def tickets_by_resolved_month(spark, export_dir):
    return measures.tickets_by_resolved_month(model(spark, export_dir))


def approx_active_customers_by_month(spark, export_dir):
    return measures.approx_active_customers_by_month(model(spark, export_dir))


def publish_stakeholder_reports(spark, export_dir):
    """Publish the business reports of all stakeholders from one star schema.

    With ``storelens.output.dir`` set, editions are kept in its folder ``reports``
    and :func:`storelens.plans.stakeholders.published_report` reads the last one."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    folder = f"{configured.rstrip('/')}/reports" if configured else fresh_run_dir(spark, "reports")
    return stakeholders.publish_stakeholder_reports(model(spark, export_dir), folder)


# ---------------------------------------------------------------- baskets and causes of change

def products_bought_together(spark, export_dir):
    return baskets.products_bought_together(model(spark, export_dir))


def revenue_bridge_by_year(spark, export_dir):
    return drivers.revenue_bridge_by_year(model(spark, export_dir))


def revenue_growth_drivers(spark, export_dir):
    return drivers.revenue_growth_drivers(model(spark, export_dir))


# ---------------------------------------------------------------- customer behaviour

def repurchase_after_ticket(spark, export_dir):
    return behaviour.repurchase_after_ticket(model(spark, export_dir))


def coupon_customer_behaviour(spark, export_dir):
    return behaviour.coupon_customer_behaviour(model(spark, export_dir))


def campaign_cac_roas(spark, export_dir):
    return behaviour.campaign_cac_roas(model(spark, export_dir))


# ---------------------------------------------------------------- timelines

def customer_history(spark, export_dir):
    return history.customer_history(model(spark, export_dir))


def ticket_backlog_by_month(spark, export_dir):
    return timelines.ticket_backlog_by_month(model(spark, export_dir))


def channel_daily_panel(spark, export_dir):
    return timelines.channel_daily_panel(model(spark, export_dir))


def customer_monthly_snapshot(spark, export_dir):
    return timelines.customer_monthly_snapshot(model(spark, export_dir))


def cohort_retention_value(spark, export_dir):
    return timelines.cohort_retention_value(model(spark, export_dir))


# ---------------------------------------------------------------- data quality

def data_quality_summary(spark, export_dir):
    return quality.data_quality_summary(model(spark, export_dir))


def star_schema_integrity_check(spark, export_dir):
    """Integrity checks, run over the published star schema."""
    m = model(spark, export_dir)
    out = fresh_run_dir(spark, "star")
    publish.build_star_schema(m, out)
    return quality.star_schema_integrity_check(_StoredModel(m, out))


def category_spelling_map(spark, export_dir):
    return quality.category_spelling_map(model(spark, export_dir))


def dq_unattributed_channel(spark, export_dir):
    return quality.dq_unattributed_channel(model(spark, export_dir))


def dq_placeholder_customers(spark, export_dir):
    return quality.dq_placeholder_customers(model(spark, export_dir))


def late_order_restatement(spark, export_dir):
    return quality.late_order_restatement(model(spark, export_dir))


class _StoredModel:
    """The published tables of a star schema read back from storage."""

    def __init__(self, m: StarModel, folder: str):
        self.spark = m.spark
        for name in publish.STAR_TABLES:
            setattr(self, name, m.spark.read.parquet(f"{folder}/{name}"))


# ---------------------------------------------------------------- incremental upserts

def upsert_customers_incremental(spark, export_dir):
    """Customer dimension kept by merging export batches by customer id:
    initial load up to the median export time, later rows merged in three
    batches (the last one twice)."""
    raw = Exports(spark, export_dir).customers
    return incremental.upsert_customers(
        spark, raw, fresh_run_dir(spark, "customers"), incremental.median_time(raw, "exported_at")
    )


def upsert_orders_incremental(spark, export_dir):
    """Order fact kept by merging load batches by order id: initial load up
    to the median load time, later rows merged in three batches (the last one
    twice)."""
    raw = Exports(spark, export_dir).orders
    return incremental.upsert_orders(spark, raw, fresh_run_dir(spark, "orders"), incremental.median_time(raw, "loaded_at"))


# ---------------------------------------------------------------- cleaning steps
# Each step returns the export after that step and every step before it, in
# the cleaning order, so a single rule can be audited on its own.

def clean_gender_case(spark, export_dir):
    return star.standardise_customers(Exports(spark, export_dir).customers)


def clean_trim_categories(spark, export_dir):
    from pyspark.sql import functions as F

    raw = Exports(spark, export_dir).products
    return raw.withColumn("category", F.trim("category")).withColumn("sub_category", F.trim("sub_category"))


def clean_canonical_categories(spark, export_dir):
    return star.standardise_products(Exports(spark, export_dir).products)


def dedupe_customers(spark, export_dir):
    return star.dedupe_customers(star.standardise_customers(Exports(spark, export_dir).customers))


def dedupe_products(spark, export_dir):
    return model(spark, export_dir).dim_products


def dedupe_orders(spark, export_dir):
    return star.dedupe_orders(Exports(spark, export_dir).orders)


def fill_customer_segment(spark, export_dir):
    return model(spark, export_dir).dim_customers


def fill_coupon_code(spark, export_dir):
    from pyspark.sql import functions as F

    deduped = star.dedupe_orders(Exports(spark, export_dir).orders)
    return deduped.withColumn("coupon_code", F.coalesce(F.col("coupon_code"), F.lit(star.NO_COUPON)))


def clean_order_date(spark, export_dir):
    return model(spark, export_dir).fact_orders


def drop_invalid_order_items(spark, export_dir):
    return model(spark, export_dir).fact_order_items
