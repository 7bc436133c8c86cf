"""DuckDB SQL fragments that restate the parsing rules independently.

The SQL restatement of each job is assembled from these fragments and run by
the tests in DuckDB over the same Parquet tables, views named after the
tables.  They restate the rules of ``hourloom.functions`` in another engine
and dialect, so a mistake in either is caught by the comparison.
"""

from __future__ import annotations

from hourloom.schemas import DEFAULT_INDUSTRY_FIELD_ID, DEFAULT_LIST_ID, MINUTE_COLUMNS

_ASCII_WS = r"[ \t\n\r\f\v]"
_UNICODE_WS = (
    r"[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INFINITY = r"(?i)[+-]?inf(inity)?"
_TIME = r"( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?"


def text(c: str) -> str:
    return f"coalesce({c}, '')"


def strip_unicode(e: str) -> str:
    return f"regexp_replace({e}, '^{_UNICODE_WS}+|{_UNICODE_WS}+$', '', 'g')"


def strip_ascii(e: str) -> str:
    return f"regexp_replace({e}, '^{_ASCII_WS}+|{_ASCII_WS}+$', '', 'g')"


def fold(c: str) -> str:
    return f"upper({strip_unicode(text(c))})"


def number_text(c: str) -> str:
    return strip_ascii(f"replace({text(c)}, ',', '')")


def is_number(c: str) -> str:
    return f"regexp_full_match({number_text(c)}, '{_NUMBER}')"


def num(c: str) -> str:
    """Lenient decimal(20,6) of a cell, 0 when not a plain number."""
    t = number_text(c)
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, '{_NUMBER}') "
        f"THEN TRY_CAST({t} AS DECIMAL(20,6)) END, 0::DECIMAL(20,6))"
    )


def _scale(value: str, huge_sign: str) -> str:
    scaled = f"(CASE WHEN {value} > 1 THEN {value} * 0.01 ELSE {value} END)"
    clamped = f"greatest(least({scaled}, 1::DECIMAL(24,12)), 0::DECIMAL(24,12))"
    return (
        f"(CASE WHEN {value} IS NOT NULL THEN round({clamped}, 4)::DOUBLE "
        f"WHEN {huge_sign} IS NOT NULL THEN (CASE WHEN {huge_sign} < 0 THEN 0.0 ELSE 1.0 END) "
        f"ELSE 0.0 END)"
    )


def merged_ratio(c: str) -> str:
    s = strip_unicode(text(c))
    rest = strip_ascii(f"regexp_replace({s}, '[%,]', '', 'g')")
    numeric = f"regexp_full_match({rest}, '{_NUMBER}')"
    infinite = f"regexp_full_match({rest}, '{_INFINITY}')"
    value = f"(CASE WHEN {numeric} THEN TRY_CAST({rest} AS DECIMAL(24,12)) END)"
    sign = f"(CASE WHEN substr({rest}, 1, 1) = '-' THEN -1 ELSE 1 END)"
    huge = f"(CASE WHEN ({numeric} AND {value} IS NULL) OR {infinite} THEN {sign} END)"
    return (
        f"(CASE WHEN {s} = '' OR lower({s}) IN ('nan', 'none') THEN 0.0 "
        f"ELSE {_scale(value, huge)} END)"
    )


def project_ratio(c: str) -> str:
    t = number_text(c)
    infinite = f"regexp_full_match({t}, '{_INFINITY}')"
    value = f"(CASE WHEN NOT {infinite} THEN {num(c)}::DECIMAL(24,12) END)"
    sign = f"(CASE WHEN substr({t}, 1, 1) = '-' THEN -1 ELSE 1 END)"
    huge = f"(CASE WHEN {infinite} THEN {sign} END)"
    return _scale(value, huge)


def date(c: str) -> str:
    t = text(c)
    iso = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_TIME}"
    us = f"[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{_TIME}"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{iso}') "
        f"THEN try_strptime(substr({t}, 1, 10), '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '{us}') "
        f"THEN try_strptime(regexp_extract({t}, '^([0-9]+/[0-9]+/[0-9]+)', 1), '%m/%d/%Y')::DATE END)"
    )


def typed_rows(source: str = "project_rows") -> str:
    """CTE body: typed assignment rows (text keys, decimals, ratios, span)."""
    keys = ", ".join(
        f"{text(c)} AS {c}"
        for c in [
            "project_batch", "month", "client_source", "start_date", "completion_date",
            "tool_type", "industry_type", "project", "dl", "pdl", "worker_id", "full_name",
            "resource_type", "resource_allocation", "work_type",
        ]
    )
    measures = ", ".join(
        f"{num(m)} AS d_{m}" for m in ["effective_hours", "final_hours", "bonus", "penalty", "billing_hours"]
    )
    return (
        f"SELECT {keys}, {text('accuracy')} AS accuracy_cell, {measures}, "
        f"{merged_ratio('accuracy')}::DECIMAL(5,4) AS merged_ratio, "
        f"{project_ratio('accuracy')}::DECIMAL(5,4) AS project_ratio, "
        f"{date('start_date')} AS s, coalesce({date('completion_date')}, {date('start_date')}) AS e "
        f"FROM {source}"
    )


def valid_rows(source: str = "project_rows") -> str:
    """CTE body: typed rows with a valid span and its length in days."""
    return f"SELECT *, (e - s) + 1 AS total_days FROM ({typed_rows(source)}) WHERE s IS NOT NULL AND e >= s"


def month_rows(source: str = "project_rows") -> str:
    """CTE body: valid rows split by month, with days in month and prorated hours."""
    months = "unnest(generate_series(date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH))::DATE"
    split = f"SELECT *, {months} AS m FROM ({valid_rows(source)})"
    days = "(least(last_day(m), e) - greatest(m, s)) + 1"
    return (
        f"SELECT *, strftime(m, '%Y-%m') AS report_month, {days} AS days, "
        f"(d_effective_hours * ({days}))::DOUBLE / total_days AS p_effective, "
        f"(d_final_hours * ({days}))::DOUBLE / total_days AS p_final, "
        f"(d_billing_hours * ({days}))::DOUBLE / total_days AS p_billing, "
        f"(d_bonus * ({days}))::DOUBLE / total_days AS p_bonus, "
        f"(d_penalty * ({days}))::DOUBLE / total_days AS p_penalty "
        f"FROM ({split})"
    )


def options(list_id: str = DEFAULT_LIST_ID, field_id: str = DEFAULT_INDUSTRY_FIELD_ID) -> str:
    """Scalar subquery: the dropdown's options array."""
    return (
        f"(SELECT type_config.options FROM field_defs WHERE list_id = '{list_id}' "
        f"AND field_id = '{field_id}' LIMIT 1)"
    )


def decode(v: str, opts: str) -> str:
    """Dropdown label of raw JSON ``v`` against options ``opts``."""
    kind = f"(CASE WHEN json_valid({v}) THEN json_type({v}) END)"
    name_kind = f"json_type({v}, '$.name')"
    name = f"json_extract_string({v}, '$.name')"
    oid = f"json_extract_string({v}, '$.id')"
    sval = f"json_extract_string({v}, '$')"

    def label_of(x: str) -> str:
        return f"list_extract(list_filter({opts}, lambda o: o.id = {x}), -1).name"

    def has(x: str) -> str:
        return f"coalesce(len(list_filter({opts}, lambda o: o.id = {x})) > 0, false)"

    pos = (
        f"(CASE WHEN {kind} = 'BOOLEAN' THEN (CASE WHEN json_extract({v}, '$')::BOOLEAN THEN 1 ELSE 0 END) "
        f"WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({v}, '$') AS BIGINT) END)"
    )
    return (
        f"coalesce(CASE "
        f"WHEN {kind} = 'OBJECT' AND {name_kind} = 'VARCHAR' AND {name} <> '' THEN {name} "
        f"WHEN {kind} = 'OBJECT' AND {has(oid)} THEN {label_of(oid)} "
        f"WHEN {kind} = 'VARCHAR' AND {has(sval)} THEN {label_of(sval)} "
        f"WHEN {pos} >= 0 AND {pos} < len({opts}) THEN list_extract({opts}, ({pos}) + 1).name "
        f"END, 'Not Set')"
    )


def first_value(field_id: str = DEFAULT_INDUSTRY_FIELD_ID) -> str:
    return f"list_extract(list_filter(custom_fields, lambda f: f.id = '{field_id}'), 1).value"


def decoded_tasks(source: str = "tasks") -> str:
    """CTE body: tasks with value_json and decoded industry_type."""
    return (
        f"SELECT *, {decode('value_json', 'opts')} AS industry_type FROM "
        f"(SELECT *, {first_value()} AS value_json, {options()} AS opts FROM {source})"
    )


def dimension(source: str = "tasks") -> str:
    """CTE body: project_batch -> industry_type, one row per task entry."""
    return f"SELECT coalesce(name, '') AS project_batch, industry_type FROM ({decoded_tasks(source)})"


def minutes(source: str = "time_log") -> str:
    """CTE body: time-log rows with text keys, decimal minutes, total and core."""
    cols = ", ".join(f"{num(c)} AS {c}" for c in MINUTE_COLUMNS)
    total = " + ".join(MINUTE_COLUMNS)
    typed = (
        f"SELECT response_id, submitted_at, {text('worker_id')} AS worker_id, "
        f"{text('project_batch')} AS project_batch, work_date, {cols} FROM {source}"
    )
    return f"SELECT *, ({total}) AS total_min, (annotation_min + qa_min) AS core_min FROM ({typed})"


def latest_log() -> str:
    """CTE body: each response at its latest submitted version."""
    return (
        "SELECT * EXCLUDE (_pos) FROM (SELECT *, row_number() OVER () AS _pos FROM time_log) "
        "QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY submitted_at DESC, _pos DESC) = 1"
    )
