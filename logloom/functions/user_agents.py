"""User-agent classification: browser (with major version), device type and
operating system as upper-case labels, e.g. ``FIREFOX24``, ``COMPUTER``,
``WINDOWS_XP``.

Rules are ordered regular expressions compiled into one ``CASE WHEN`` chain
per output, so classification runs inside generated code with no Python
per row. Matching ignores case; a null, empty or unmatched agent is UNKNOWN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"

# Browser rules, first match wins: (label prefix, pattern with the major version as group 1, or None).
BROWSER_RULES = [
    ("BOT", r"(?i)(?:bot|crawler|spider|slurp)\b", None),
    ("EDGE", r"(?i)\bEdg(?:e|A|iOS)?/(\d+)", 1),
    ("OPERA", r"(?i)\bOPR/(\d+)", 1),
    ("OPERA", r"(?i)\bOpera\b.*\bVersion/(\d+)", 1),
    ("OPERA", r"(?i)\bOpera[/ ](\d+)", 1),
    ("CHROME", r"(?i)\b(?:Chrome|CriOS)/(\d+)", 1),
    ("FIREFOX", r"(?i)\b(?:Firefox|FxiOS)/(\d+)", 1),
    ("IE", r"(?i)\bMSIE (\d+)", 1),
    ("IE11", r"(?i)\bTrident/7\.", None),
    ("MOBILE_SAFARI", r"(?i)\bMobile/\w+.*\bSafari/", None),
    ("SAFARI", r"(?i)\bVersion/(\d+).*\bSafari/", 1),
]

# Operating-system rules, first match wins.
OS_RULES = [
    ("WINDOWS_10", r"(?i)Windows NT 10\."),
    ("WINDOWS_81", r"(?i)Windows NT 6\.3"),
    ("WINDOWS_8", r"(?i)Windows NT 6\.2"),
    ("WINDOWS_7", r"(?i)Windows NT 6\.1"),
    ("WINDOWS_VISTA", r"(?i)Windows NT 6\.0"),
    ("WINDOWS_XP", r"(?i)Windows NT 5\.[12]"),
    ("WINDOWS_PHONE", r"(?i)Windows Phone"),
    ("WINDOWS", r"(?i)Windows"),
    ("IOS", r"(?i)\b(?:iPhone|iPad|iPod)\b"),
    ("ANDROID", r"(?i)\bAndroid\b"),
    ("MAC_OS_X", r"(?i)Mac OS X"),
    ("CHROME_OS", r"(?i)\bCrOS\b"),
    ("LINUX", r"(?i)\b(?:Linux|X11)\b"),
]

# Device type follows the operating system; iOS and Android split into tablets and phones.
COMPUTER_OS = ("WINDOWS_10", "WINDOWS_81", "WINDOWS_8", "WINDOWS_7", "WINDOWS_VISTA", "WINDOWS_XP",
               "WINDOWS", "MAC_OS_X", "CHROME_OS", "LINUX")
TABLET_PATTERN = r"(?i)\biPad\b|\bAndroid\b(?!.*\bMobile\b)"


def _chain(agent: Column, cases: list[tuple[Column, Column]]) -> Column:
    out = None
    for cond, value in cases:
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(F.lit(UNKNOWN))


def browser(agent: Column) -> Column:
    cases = []
    for label, pattern, group in BROWSER_RULES:
        value = F.concat(F.lit(label), F.regexp_extract(agent, pattern, group)) if group else F.lit(label)
        cases.append((agent.rlike(pattern), value))
    return _chain(agent, cases)


def operating_system(agent: Column) -> Column:
    return _chain(agent, [(agent.rlike(p), F.lit(label)) for label, p in OS_RULES])


def device(agent: Column, os: Column) -> Column:
    return (
        F.when(os.isin(*COMPUTER_OS), F.lit("COMPUTER"))
        .when(os.isin("IOS", "ANDROID") & agent.rlike(TABLET_PATTERN), F.lit("TABLET"))
        .when(os.isin("IOS", "ANDROID", "WINDOWS_PHONE"), F.lit("MOBILE"))
        .otherwise(F.lit(UNKNOWN))
    )


def classify(agent: Column) -> Column:
    """``struct<browser, device, os>`` for an agent string; all UNKNOWN for null."""
    a = F.coalesce(agent, F.lit(""))
    os = operating_system(a)
    return F.struct(browser(a).alias("browser"), device(a, os).alias("device"), os.alias("os"))


# ---------------------------------------------------------------- SQL form
# The same ordered rules rendered as Spark SQL text, for functions that SQL
# users call by name (see ``logloom.plans.user_agents.register_sql_functions``).

def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def browser_sql(agent: str) -> str:
    cases = []
    for label, pattern, group in BROWSER_RULES:
        value = (f"concat({_sql_text(label)}, regexp_extract({agent}, {_sql_text(pattern)}, {group}))"
                 if group else _sql_text(label))
        cases.append(f"WHEN {agent} RLIKE {_sql_text(pattern)} THEN {value}")
    return f"CASE {' '.join(cases)} ELSE {_sql_text(UNKNOWN)} END"


def operating_system_sql(agent: str) -> str:
    cases = " ".join(f"WHEN {agent} RLIKE {_sql_text(p)} THEN {_sql_text(label)}" for label, p in OS_RULES)
    return f"CASE {cases} ELSE {_sql_text(UNKNOWN)} END"


def device_sql(agent: str, os: str) -> str:
    computer = ", ".join(_sql_text(x) for x in COMPUTER_OS)
    return (f"CASE WHEN {os} IN ({computer}) THEN 'COMPUTER' "
            f"WHEN {os} IN ('IOS', 'ANDROID') AND {agent} RLIKE {_sql_text(TABLET_PATTERN)} THEN 'TABLET' "
            f"WHEN {os} IN ('IOS', 'ANDROID', 'WINDOWS_PHONE') THEN 'MOBILE' ELSE {_sql_text(UNKNOWN)} END")

