"""Enrich log rows with the browser, device and operating system behind their user agent."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.user_agents import browser_sql, classify, device_sql, operating_system_sql
from logloom.sources.tables import load


def enrich(rows: DataFrame, agent_col: str = "user_agent") -> DataFrame:
    """Adds ``browser``, ``device`` and ``os`` columns (one native projection)."""
    return rows.select("*", classify(F.col(agent_col)).alias("__ua")).select(
        *rows.columns, "__ua.browser", "__ua.device", "__ua.os")


def enrich_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bid-log row's id and agent with its browser, device and OS."""
    bids = load(spark, tables_dir, "bid_log").select("bid_id", "user_agent")
    return enrich(bids)


def agent_family_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid-log rows per (browser, device, os): the traffic mix behind the bids."""
    rows = enrich_user_agents(spark, tables_dir)
    return rows.groupBy("browser", "device", "os").agg(F.count(F.lit(1)).alias("rows"))


def register_sql_functions(spark: SparkSession) -> None:
    """Temporary SQL functions over the same rules, inlined by the planner:

    * ``user_agent_labels(agent)``: a table function with one row
      ``(browser, device, os)``, for ``FROM logs, LATERAL user_agent_labels(logs.user_agent)``;
    * ``user_agent_browser(agent)``, ``user_agent_os(agent)``, ``user_agent_device(agent)``.
    """
    a = "coalesce(agent, '')"
    os = operating_system_sql(a)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION user_agent_browser(agent STRING) RETURNS STRING RETURN {browser_sql(a)}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION user_agent_os(agent STRING) RETURNS STRING RETURN {os}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION user_agent_device(agent STRING) RETURNS STRING "
              f"RETURN {device_sql(a, os)}")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION user_agent_labels(agent STRING) "
              "RETURNS TABLE(browser STRING, device STRING, os STRING) "
              "RETURN SELECT user_agent_browser(agent), user_agent_device(agent), user_agent_os(agent)")


def enrich_user_agents_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``enrich_user_agents`` written in SQL with the lateral table function."""
    register_sql_functions(spark)
    view = f"bid_log_{uuid.uuid4().hex[:8]}"
    load(spark, tables_dir, "bid_log").select("bid_id", "user_agent").createOrReplaceTempView(view)
    return spark.sql(f"SELECT b.bid_id, b.user_agent, t.browser, t.device, t.os "
                     f"FROM {view} b, LATERAL user_agent_labels(b.user_agent) t")

