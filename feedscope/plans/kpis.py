"""KPI report jobs over the feed log.

``as_of`` is the day the report runs; it covers the eight days before it, so the
report date (``as_of`` - 1) has both a day-ago and a week-ago baseline.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators import drivers, kpis
from feedscope.session import materialize
from feedscope.sources.tables import read_feed, read_messages

DEFAULT_AS_OF = _dt.date(2023, 2, 1)
# Relative standard deviation of the approximate distinct counts; 1% keeps estimates
# well inside a 5% error band.
APPROX_RSD = 0.01


def daily_kpis(spark: SparkSession, base: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return kpis.daily_kpis(read_feed(spark, base), as_of)


def daily_kpis_by_group(spark: SparkSession, base: str) -> DataFrame:
    return kpis.kpis_by_date(read_feed(spark, base), by=["exp_group"])


def daily_kpis_approx(spark: SparkSession, base: str) -> DataFrame:
    return kpis.kpis_by_date(read_feed(spark, base), approx_rsd=APPROX_RSD)


def kpi_changes(spark: SparkSession, base: str) -> DataFrame:
    return kpis.kpi_changes(kpis.kpis_by_date(read_feed(spark, base)))


def kpi_series(spark: SparkSession, base: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return kpis.kpi_series(kpis.daily_kpis(read_feed(spark, base), as_of))


def kpi_report_text(spark: SparkSession, base: str) -> DataFrame:
    # The small per-date table is written once: values, day-ago and week-ago figures all come from it.
    daily = materialize(kpis.kpis_by_date(read_feed(spark, base)), "daily-kpis")
    return kpis.kpi_report_text(daily, kpis.kpi_changes(daily))


def feed_kpi_report(spark: SparkSession, base: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's report text; reads only the eight days the report needs."""
    return feed_kpi_report_parts(spark, base, as_of)["report"]


def feed_kpi_report_parts(spark: SparkSession, base: str, as_of: _dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The report's three products: the eight-day KPI table, the chart series and the text row."""
    daily = materialize(kpis.daily_kpis(read_feed(spark, base), as_of), "daily-kpis")
    report_date = as_of - _dt.timedelta(days=1)
    text = kpis.kpi_report_text(daily, kpis.kpi_changes(daily)).where(F.col("date") == F.lit(report_date))
    return {
        "kpis": daily,
        "series": kpis.kpi_series(daily),
        "report": text.select(F.col("date").alias("report_date"), "text"),
    }


def kpi_anomaly_alerts(
    spark: SparkSession, base: str, window: int = 7, threshold: float = 3.0, alert_dir: str | None = None
) -> DataFrame:
    """Flags feed and messenger metrics outside their trailing range; flagged rows are the alerts.

    With ``alert_dir`` the alerts are also written there, one partition per date,
    replacing the dates this run covers.
    """
    from feedscope.operators.alerts import anomaly_flags, daily_activity_metrics
    from feedscope.sources.tables import read_messages

    flags = anomaly_flags(daily_activity_metrics(read_feed(spark, base), read_messages(spark, base)), window, threshold)
    if alert_dir is not None:
        (
            flags.where("is_anomaly").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("date").parquet(alert_dir)
        )
    return flags


def daily_message_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Messenger KPIs per date, the companion of the feed report."""
    from feedscope.sources.tables import read_messages

    return kpis.message_kpis_by_date(read_messages(spark, base))


def message_kpi_changes(spark: SparkSession, base: str) -> DataFrame:
    """Day-on-day and week-on-week changes of the messenger KPIs for every date."""
    from feedscope.sources.tables import read_messages

    daily = kpis.message_kpis_by_date(read_messages(spark, base))
    return kpis.kpi_changes(daily, metrics=kpis.MESSAGE_METRICS)


def daily_app_activity(spark: SparkSession, base: str) -> DataFrame:
    """Daily users of the feed only, the messenger only, both, and either."""
    from feedscope.sources.tables import read_messages

    return kpis.app_activity_by_date(read_feed(spark, base), read_messages(spark, base))


def messenger_kpi_report(spark: SparkSession, base: str, as_of: _dt.date | None = None) -> DataFrame:
    """The messenger half of the daily report as text; with ``as_of``, only that of the day before it."""
    from feedscope.sources.tables import read_messages

    daily = materialize(kpis.message_kpis_by_date(read_messages(spark, base)), "daily-kpis")
    text = kpis.message_report_text(daily)
    return text if as_of is None else text.where(F.col("report_date") == F.lit(as_of - _dt.timedelta(days=1)))


def kpi_change_drivers(spark: SparkSession, base: str) -> DataFrame:
    """How much each gender label, age band and OS contributed to the change of five metrics since yesterday and last week."""
    return drivers.kpi_change_drivers(read_feed(spark, base), read_messages(spark, base))
