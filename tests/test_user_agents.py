"""User-agent labels."""

from __future__ import annotations

from logloom.plans.user_agents import enrich

AGENTS = [
    ("Mozilla/5.0 (Windows NT 5.1; rv:24.0) Gecko/20100101 Firefox/24.0", ("FIREFOX24", "COMPUTER", "WINDOWS_XP")),
    ("mozilla/5.0 (windows nt 5.1; rv:24.0) gecko/20100101 firefox/24.0", ("FIREFOX24", "COMPUTER", "WINDOWS_XP")),
    ("Mozilla/5.0 (Windows NT 6.1) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/30.0 Safari/537.36", ("CHROME30", "COMPUTER", "WINDOWS_7")),
    ("Mozilla/4.0 (compatible; MSIE 8.0; Windows NT 6.1)", ("IE8", "COMPUTER", "WINDOWS_7")),
    ("Mozilla/5.0 (iPad; CPU OS 14_4 like Mac OS X) AppleWebKit/605.1.15 Version/15.1 Mobile/15E148 Safari/604.1", ("MOBILE_SAFARI", "TABLET", "IOS")),
    ("Mozilla/5.0 (Linux; Android 4.1; Nexus) Mobile Safari/534.30", ("UNKNOWN", "MOBILE", "ANDROID")),
    ("Mozilla/5.0 (compatible; ExampleBot/2.1; +http://bot.example.org/info)", ("BOT", "UNKNOWN", "UNKNOWN")),
    ("", ("UNKNOWN", "UNKNOWN", "UNKNOWN")),
    (None, ("UNKNOWN", "UNKNOWN", "UNKNOWN")),
]


def test_labels(spark):
    df = spark.createDataFrame([(a,) for a, _ in AGENTS], "user_agent string")
    got = [(r.browser, r.device, r.os) for r in enrich(df).collect()]
    assert got == [e for _, e in AGENTS]


def test_sql_functions_match_dataframe_labels(spark):
    from logloom.plans.user_agents import register_sql_functions

    register_sql_functions(spark)
    spark.createDataFrame([(i, a) for i, (a, _) in enumerate(AGENTS)], "id int, user_agent string") \
        .createOrReplaceTempView("agents_under_test")
    lateral = spark.sql("SELECT a.id, t.browser, t.device, t.os FROM agents_under_test a, "
                        "LATERAL user_agent_labels(a.user_agent) t ORDER BY a.id").collect()
    assert [(r.browser, r.device, r.os) for r in lateral] == [e for _, e in AGENTS]
    scalar = spark.sql("SELECT user_agent_browser(user_agent) AS b, user_agent_device(user_agent) AS d, "
                       "user_agent_os(user_agent) AS o FROM agents_under_test ORDER BY id").collect()
    assert [tuple(r) for r in scalar] == [e for _, e in AGENTS]


def test_sql_enrichment_equals_dataframe_enrichment(spark, sf001):
    from logloom.plans.user_agents import enrich_user_agents, enrich_user_agents_sql

    a, b = enrich_user_agents_sql(spark, sf001), enrich_user_agents(spark, sf001)
    assert a.columns == b.columns
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
