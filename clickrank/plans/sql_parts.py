"""DuckDB SQL fragments used to build this package's ``*_SQL`` reference queries.

The queries are deliberately naive, exploding each event into all of its windows, and share no logic with the
Spark operators they are compared against.
"""

FIVE_MINUTES_MS = 300_000
ONE_HOUR_MS = 3_600_000


def to_epoch_ms(timestamp: str) -> str:
    return f"CAST(floor(epoch_us({timestamp}) / 1000) AS BIGINT)"


def floor_to(time_ms: str, period_ms: int) -> str:
    return f"(CAST(floor({time_ms} / {period_ms}) AS BIGINT) * {period_ms})"


def date_of(time_ms: str) -> str:
    return f"CAST(make_timestamp({time_ms} * 1000) AS DATE)"


BEHAVIOR = f"(SELECT *, {to_epoch_ms('ts')} AS ts_ms, {to_epoch_ms('arrived_at')} AS arrived_ms FROM behavior_events)"
ACCESS = f"(SELECT *, {to_epoch_ms('ts')} AS ts_ms, {to_epoch_ms('arrived_at')} AS arrived_ms FROM access_events)"


def views_in(events: str) -> str:
    return f"(SELECT * FROM {events} WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_ms IS NOT NULL)"


def requests_in(events: str) -> str:
    return f"(SELECT * FROM {events} WHERE http_method = 'GET' AND url IS NOT NULL AND ts_ms IS NOT NULL)"


VIEWS = views_in(BEHAVIOR)
REQUESTS = requests_in(ACCESS)


def _parse_integer_field(index: int, data_type: str) -> str:
    field = f"fields[{index + 1}]"
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS {data_type}) END"


def validate_behavior_lines(lines: str) -> str:
    """Return SQL that parses each ``line`` into fields and sets ``reason`` if the line is malformed."""
    return f"""(
    SELECT *, CASE WHEN coalesce(len(fields), 0) < 5 THEN 'too_few_fields'
                   WHEN user_id IS NULL THEN 'bad_user_id'
                   WHEN item_id IS NULL THEN 'bad_item_id'
                   WHEN category_id IS NULL THEN 'bad_category_id'
                   WHEN ts_ms IS NULL THEN 'bad_time' END AS reason
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS fields,
                 {_parse_integer_field(0, "BIGINT")} AS user_id, {_parse_integer_field(1, "BIGINT")} AS item_id,
                 {_parse_integer_field(2, "INTEGER")} AS category_id, fields[4] AS behavior, {_parse_integer_field(4, "BIGINT")} AS epoch_s,
                 CASE WHEN epoch_s BETWEEN 0 AND 9999999999 THEN epoch_s * 1000 END AS ts_ms
          FROM {lines}))"""


PARSED_BEHAVIOR_LINES = validate_behavior_lines("behavior_lines")
PARSED_ACCESS_LINES = """(
    SELECT *, CASE WHEN len(fields) < 7 THEN 'too_few_fields'
                   WHEN NOT regexp_full_match(fields[4], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}(:[0-9]{1,2}){3}')
                       THEN 'bad_time_format'
                   WHEN coalesce(ts_ms, -1) < 0 THEN 'impossible_time' END AS reason
    FROM (SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS fields,
                 fields[1] AS ip, fields[2] AS user_id, fields[6] AS http_method, fields[7] AS url,
                 epoch_ms(try_strptime(fields[4], '%d/%m/%Y:%H:%M:%S')) AS ts_ms
          FROM access_lines))"""

# DuckDB replaces an invalid byte with "?", Spark with U+FFFD. This only matters if the byte is in the behavior field.
_TOPIC_LINES = """(
    SELECT DISTINCT partition_id, record_offset, appended_at, decode(record_value, 'replace') AS line
    FROM behavior_topic WHERE topic = 'hotitems')"""
PARSED_TOPIC_LINES = validate_behavior_lines(_TOPIC_LINES)

VALID_BEHAVIOR_LINES = f"(SELECT * FROM {PARSED_BEHAVIOR_LINES} WHERE reason IS NULL)"
VALID_ACCESS_LINES = f"(SELECT * FROM {PARSED_ACCESS_LINES} WHERE reason IS NULL)"
VALID_TOPIC_LINES = f"(SELECT * FROM {PARSED_TOPIC_LINES} WHERE reason IS NULL)"


def assign_windows(
    relation: str, size: int = ONE_HOUR_MS, slide: int = FIVE_MINUTES_MS
) -> str:
    """Return SQL that explodes each row into one row per window containing its ``ts_ms``."""
    return f"""(
    SELECT * FROM (SELECT *, {floor_to("ts_ms", slide)} - unnest(range(0, {size}, {slide})) + {size} AS window_end_ms
                   FROM {relation})
    WHERE window_end_ms > ts_ms)"""


def aggregate_by_window(
    relation: str, keys: str, measures: str = "count(*) AS cnt"
) -> str:
    """Return SQL that computes ``measures`` grouped by ``window_end_ms`` and ``keys``."""
    return f"(SELECT window_end_ms, {keys}, {measures} FROM {relation} GROUP BY window_end_ms, {keys})"


def rank_rows(
    relation: str, order_by: str, partition_by: str = "window_end_ms", n: int | None = 5
) -> str:
    """Return SQL that adds ``row_num`` and keeps the top ``n`` rows per partition, or all rows if ``n`` is None."""
    ranked = f"(SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS row_num FROM {relation})"
    return ranked if n is None else f"(SELECT * FROM {ranked} WHERE row_num <= {n})"


def build_leaderboard(
    relation: str,
    key: str,
    size: int = ONE_HOUR_MS,
    slide: int = FIVE_MINUTES_MS,
    n: int | None = 5,
) -> str:
    """Return SQL for the top ``n`` keys per window, with ``window_end_ms``, the key, ``cnt`` and ``row_num``."""
    return rank_rows(
        aggregate_by_window(assign_windows(relation, size, slide), key),
        f"cnt DESC, {key}",
        n=n,
    )


def build_grouped_leaderboard(
    relation: str, group_col: str, key: str, n: int = 5
) -> str:
    """Return SQL for a separate leaderboard per value of ``group_col``."""
    return rank_rows(
        aggregate_by_window(assign_windows(relation), f"{group_col}, {key}"),
        f"cnt DESC, {key}",
        f"window_end_ms, {group_col}",
        n,
    )


def with_max_event_time(events: str, arrival_expr: str) -> str:
    """Return SQL that adds ``clock_ms``, the maximum event time among rows with a smaller ``arrival_expr``."""
    return f"""(
    SELECT * FROM (SELECT *, {arrival_expr} AS arrival FROM {events})
    JOIN (SELECT arrival,
                 max(latest_ms) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
          FROM (SELECT {arrival_expr} AS arrival, max(ts_ms) AS latest_ms FROM {events} GROUP BY ALL)) USING (arrival))"""


def with_max_event_time_by_delivery(events: str) -> str:
    """Return SQL that adds ``clock_ms``, the maximum event time among rows that arrived on an earlier date."""
    return with_max_event_time(events, date_of("arrived_ms"))


ITEM_COUNTS = aggregate_by_window(assign_windows(VIEWS), "item_id")
ITEM_LEADERBOARD = build_leaderboard(VIEWS, "item_id")
LOG_ITEM_LEADERBOARD = build_leaderboard(views_in(VALID_BEHAVIOR_LINES), "item_id")
