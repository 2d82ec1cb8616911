"""The business reports of all stakeholders, published together.

Each run stores a complete edition: the cleaned star schema once, every report
read from it, and the aggregates that several of these reports start from. An edition counts only once its last table is written and
entered in the index, so readers move from one whole set of reports to the next
and never see a mixture. Earlier editions stay until their owner removes them.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans import reports
from storelens.plans.model import StarModel, StoredModel
from storelens.plans.publish import store_model
from storelens.sources.sinks import table_path, write_table

STAKEHOLDER_REPORTS = {
    "Chief Executive Officer": (reports.revenue_trend_mom, reports.revenue_by_year, reports.top_decile_customers, reports.pareto_concentration),
    "VP of Marketing": (reports.channel_value, reports.traffic_by_channel_device, reports.channel_cac_roas),
    "Head of Merchandising": (reports.category_profitability, reports.product_rank_gap, reports.discount_erosion, reports.coupon_impact),
    "Director of Customer Experience": (
        reports.delivery_bucket_support, reports.tickets_by_issue_type, reports.monthly_cancel_return, reports.overall_cancel_return,
    ),
}
INDEX = "index"


class EditionModel(StoredModel):
    """The stored star schema of one edition. What several reports start from is
    stored in ``shared_dir`` when the first of them asks for it."""

    def __init__(self, spark: SparkSession, star_dir: str, shared_dir: str):
        super().__init__(spark, star_dir)
        self.shared_dir = shared_dir
        self._kept: dict[str, DataFrame] = {}

    def shared(self, result: Callable[[StarModel], DataFrame]) -> DataFrame:
        name = result.__name__.strip("_")
        if name not in self._kept:
            path = table_path(self.shared_dir, name)
            result(self).write.parquet(path)
            self._kept[name] = self.spark.read.parquet(path)
        return self._kept[name]


def publish_stakeholder_reports(m: StarModel, folder: str) -> DataFrame:
    """Publish a new edition of all reports under ``folder``; returns each report's stakeholder, name and stored rows."""
    edition = f"edition-{time.time_ns():020}"
    path = table_path(folder, edition)
    star = EditionModel(m.spark, store_model(m, f"{path}/star").star_dir, f"{path}/shared")
    rows = [
        (stakeholder, report.__name__, write_table(report(star), path, report.__name__))
        for stakeholder, wanted in STAKEHOLDER_REPORTS.items()
        for report in wanted
    ]
    published = m.spark.createDataFrame(rows, "stakeholder string, report_name string, row_count bigint")
    published.withColumn("edition", F.lit(edition)).coalesce(1).write.mode("append").parquet(table_path(folder, INDEX))
    return published


def published_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The report ``name`` as of the last complete edition under ``folder``."""
    edition = spark.read.parquet(table_path(folder, INDEX)).agg(F.max("edition")).first()[0]
    return spark.read.parquet(table_path(table_path(folder, edition), name))
