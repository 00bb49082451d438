"""DuckDB SQL fragments shared across query definitions."""

from logweir.plans.settings import HOURLY_CUTOFFS, OWN_AGENT
from logweir.schemas import ACCESS, CLIENT, Record, columns

ACCESS_COLUMNS = ", ".join(columns(ACCESS))
CLIENT_COLUMNS = ", ".join(columns(CLIENT))


def period_start(ts_ms: str, length_ms: int | str) -> str:
    return f"(floor(({ts_ms}) / {length_ms})::BIGINT * {length_ms})"


def date_of(ts_ms: str) -> str:
    return f"(DATE '1970-01-01' + floor(({ts_ms}) / 86400000)::INT)"


def section(path: str = "url_path") -> str:
    return f"CASE WHEN regexp_matches({path}, '/[^/]') THEN split_part({path}, '/', 2) ELSE 'default' END"


def code(text: str, num_bytes: int | str) -> str:
    return f"('0x0' || substr(hex(encode({text})), 1, 2 * {num_bytes}))::BIGINT"


def random_bits(salt: str, key: str) -> str:
    return f"('0x' || md5('{salt}:42:' || {key})[:8])::BIGINT"


def is_test(key: str = "sample_id") -> str:
    return f"({random_bits('split', key)} < 429496729)"


def risk(method: str = "lower(http_method)") -> str:
    return (
        f"(if({method} = 'delete', 3, 0) + if(http_code BETWEEN 400 AND 499, 5, 0)"
        f" + if(user_agent = '{OWN_AGENT}', 0, 1))"
    )


def within(ts_ms: str, bounds: tuple[int, int]) -> str:
    return f"{ts_ms} BETWEEN {bounds[0]} AND {bounds[1]}"


WINDOW_END = f"({period_start('ts_ms', 15000)} + 15000)"
HOUR_START = period_start("ts_ms", 3600000)
DELIVERY_NUMBER = " + ".join(
    ["1", *(f"(epoch_us(arrived_at) >= {cutoff}000)::INT" for cutoff in HOURLY_CUTOFFS)]
)


def offset_ms(text: str) -> str:
    """Convert a trailing UTC offset like ``+0100`` to milliseconds. With ``%z``, DuckDB would accept February 30."""
    return f"(if({text}[-5] = '-', -60000, 60000) * ({text}[-4:-3]::INT * 60 + {text}[-2:]::INT))"


def access_time(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d\d?/[A-Za-z]{{3}}/\d{{4}}:\d\d:\d\d:\d\d(\.\d{{3}})? [+-]\d{{4}}')
        THEN epoch_ms(try_strptime({text}[:-7], ['%d/%b/%Y:%H:%M:%S.%g', '%d/%b/%Y:%H:%M:%S'])) - {offset_ms(text)}
        END"""


def client_local_time(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d\.\d\d\.\d{{4}} \d\d:\d\d:\d\d\.\d{{3}}')
        THEN try_strptime({text}, '%d.%m.%Y %H:%M:%S.%g') END"""


def integer(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS INT) END"


def access_by_layout(lines: str, text: str) -> str:
    """Build a subquery that adds the parsed access fields, ``has_layout`` and ``ok`` to each line."""
    line_pattern = (
        r'(?s)^([^\s\v]+) [^\s\v]+ ([^\s\v]+) \[([^\]]+)\] "([^"]*)" (\d+) (\d+|-) '
        r'"((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"'
    )
    request_pattern = r"^(\w+) ([^\s\v]+)(?: HTTP/([\d.]+))?$"
    return f"""(
        SELECT * EXCLUDE (g), g.ip AS ip, g.id AS request_id, {access_time("g.time")} AS ts_ms,
            nullif(regexp_extract(g.request, '{request_pattern}', 1), '') AS http_method,
            nullif(regexp_extract(g.request, '{request_pattern}', 2), '') AS url_path,
            nullif(regexp_extract(g.request, '{request_pattern}', 3), '') AS http_version,
            try_cast(g.status AS INT) AS http_code, {integer("g.size")} AS body_bytes,
            replace(g.referer, '"', '') AS referer, replace(g.agent, '"', '') AS user_agent,
            coalesce(g.ip <> '', false) AS has_layout,
            has_layout AND ts_ms IS NOT NULL AND http_code IS NOT NULL
                AND (g.size = '-' OR body_bytes IS NOT NULL) AS ok
        FROM (
            SELECT *, regexp_extract({text}, '{line_pattern}',
                ['ip', 'id', 'time', 'request', 'status', 'size', 'referer', 'agent']) AS g
            FROM {lines}))"""


def client_by_layout(lines: str, text: str) -> str:
    """Build a subquery that adds the parsed client fields, ``clock``, ``has_layout`` and ``ok`` to each line."""
    line_pattern = r"^(\d\d\.\d\d\.\d{4} \d\d:\d\d:\d\d\.\d{3}) ([^\s\v]+) (\w+) (\w+): user=([\w.-]+) resource=(/[^\s\v]*)"
    return f"""(
        SELECT * EXCLUDE (g), {client_local_time("g.time")} AS clock, epoch_ms(clock) AS ts_ms,
            g.logger AS java_file, g.thread AS thread_name, g.level AS log_level, g.id AS request_id,
            g.path AS resource_path, coalesce(g.time <> '', false) AS has_layout, ts_ms IS NOT NULL AS ok
        FROM (
            SELECT *, regexp_extract({text}, '{line_pattern}', ['time', 'logger', 'thread', 'level', 'id', 'path']) AS g
            FROM {lines}))"""


def envelopes_with_tag(tag: str) -> str:
    return f"(SELECT * FROM log_envelopes WHERE list_contains(tags, '{tag}'))"


ACCESS_LINES = access_by_layout(
    "(FROM log_lines WHERE log_tag = 'access')", "line_text"
)
CLIENT_LINES = client_by_layout(
    "(FROM log_lines WHERE log_tag = 'client')", "line_text"
)

ACCESS_RAW_FIELDS = f"""(
    SELECT envelope_id, p[1] AS ip, p[3] AS request_id, p[4] || ' ' || p[5] AS time_text, p[6] AS http_method,
        p[7] AS url_path, p[8] AS http_version, p[9] AS http_code, p[10] AS body_bytes, p[11] AS referer,
        split(message, '"')[6] AS user_agent
    FROM (SELECT *, split(translate(message, '"[]', ''), ' ') AS p FROM {envelopes_with_tag("access")})
    WHERE referer IS NOT NULL AND user_agent IS NOT NULL)"""

ACCESS_BY_POSITION = f"""(
    FROM (
        SELECT * REPLACE ({integer("http_code")} AS http_code, {integer("body_bytes")} AS body_bytes),
            {access_time("time_text")} AS ts_ms
        FROM {ACCESS_RAW_FIELDS})
    SELECT envelope_id, {ACCESS_COLUMNS}
    WHERE ts_ms IS NOT NULL AND http_code IS NOT NULL AND body_bytes IS NOT NULL)"""

CLIENT_BY_POSITION = f"""(
    SELECT envelope_id, epoch_ms({client_local_time("p[1] || ' ' || p[2]")}) AS ts_ms, p[3] AS java_file,
        p[4] AS thread_name, replace(p[5], ':', '') AS log_level, split(p[6], '=')[2] AS request_id,
        split(p[7], '=')[2] AS resource_path
    FROM (SELECT *, split(message, ' ') AS p FROM {envelopes_with_tag("client")})
    WHERE ts_ms IS NOT NULL AND request_id <> '' AND resource_path <> '')"""


def json_documents(rows: str, text: str) -> str:
    """Build a subquery that adds a ``doc`` column holding the text if it is a single JSON object, otherwise null."""
    return f"""(
        SELECT *, CASE WHEN json_valid({text}) THEN if(json_type({text}) = 'OBJECT', {text}, NULL) END AS doc
        FROM {rows})"""


def json_field(name: str, type_name: str) -> str:
    path = f"'$.\"{name}\"'"
    if type_name == "string":
        return f"(doc ->> {path})"
    if type_name == "array<string>":
        return (
            f"""if(json_type(doc, {path}) = 'ARRAY', doc ->> '$."{name}"[*]', NULL)"""
        )
    return f"if(json_type(doc, {path}) LIKE '%BIGINT', try_cast(doc ->> {path} AS {type_name}), NULL)"


def decoded(rows: str, text: str, key: str, schema: Record) -> str:
    """Build a subquery that selects the key and decoded schema fields from rows whose text is a JSON object."""
    fields = ", ".join(
        f"{json_field(field.json_name, field.type)} AS {field.column}"
        for field in schema
    )
    return f"(SELECT {key}, {fields} FROM {json_documents(rows, text)} WHERE doc IS NOT NULL)"


def pairs(access: str = "access_events", client: str = "client_events") -> str:
    """Join on ``request_id``, selecting the access columns, the client event as ``answer``, and ``latency_ms``."""
    return f"""(
        SELECT a.*, c AS answer, c.ts_ms - a.ts_ms AS latency_ms
        FROM {access} AS a JOIN {client} AS c USING (request_id)
        WHERE a.ts_ms IS NOT NULL AND c.ts_ms IS NOT NULL)"""


def scored(events: str = "access_events") -> str:
    """Score events with ``tree_nodes``, adding ``leaf_id``, ``count0``, ``count1``, ``probability`` and ``flag``."""
    return f"""(
        WITH RECURSIVE events AS MATERIALIZED (
            SELECT *, [ts_ms::FLOAT, {code("http_method", 3)}::FLOAT, http_code::FLOAT,
                {code("user_agent", 3)}::FLOAT]::DOUBLE[] AS inputs
            FROM {events}),
        nodes AS MATERIALIZED (
            SELECT *, list_position(['ts_ms', 'method_code', 'http_code', 'agent_code'], feature) AS input,
                lead(node_id) OVER (PARTITION BY parent_id ORDER BY child_order) AS next_sibling,
                (SELECT arg_min(node_id, child_order) FROM tree_nodes WHERE parent_id = n.node_id) AS first_child
            FROM tree_nodes AS n),
        walk AS (
            SELECT DISTINCT inputs, NULL::BIGINT AS entered,
                (SELECT node_id FROM nodes WHERE parent_id NOT IN (SELECT node_id FROM nodes)) AS trying
            FROM events
            UNION ALL
            SELECT inputs, if(feature = 'always' OR inputs[input] <= threshold, node_id, NULL),
                CASE WHEN feature = 'always' OR inputs[input] <= threshold THEN first_child
                    WHEN inputs[input] > threshold THEN next_sibling END
            FROM walk JOIN nodes ON node_id = trying)
        SELECT events.* EXCLUDE (inputs), entered AS leaf_id, count0, count1,
            count1 / (count0 + count1) AS probability, (probability > 0.5)::INT AS flag
        FROM events
        JOIN walk ON trying IS NULL AND walk.inputs IS NOT DISTINCT FROM events.inputs
        LEFT JOIN tree_nodes ON node_id = entered)"""


def popular(access: str = "access_events") -> str:
    return f"""(
        SELECT {section()} AS site_section, {WINDOW_END} AS window_end_ms, count(*) AS hits
        FROM {access} WHERE ts_ms IS NOT NULL GROUP BY ALL)"""


def latency(access: str = "access_events", client: str = "client_events") -> str:
    return f"""(
        SELECT {date_of(WINDOW_END)} AS window_date, {WINDOW_END} AS window_end_ms,
            min(latency_ms) AS min_ms, max(latency_ms) AS max_ms, avg(latency_ms) AS avg_ms
        FROM {pairs(access, client)} GROUP BY ALL)"""


def malicious(access: str = "access_events") -> str:
    return f"""(
        SELECT {date_of(WINDOW_END)} AS window_date, {WINDOW_END} AS window_end_ms, count(*) AS requests,
            count(*) FILTER (flag = 1) AS flagged
        FROM {scored(access)} WHERE ts_ms IS NOT NULL GROUP BY ALL)"""


def stored(name: str) -> str:
    return f"(SELECT * EXCLUDE (window_end), epoch_ms(window_end) AS window_end_ms FROM {name}_stored)"


def upserted(updates: str, name: str, keys: str) -> str:
    return f"WITH new AS {updates} FROM new UNION ALL BY NAME FROM {stored(name)} ANTI JOIN new USING ({keys})"


def bayes_values(events: str) -> str:
    """Unpivot events that have all three features into one row per ``feature``, with its ``feature_value``."""
    return f"""(
        SELECT *, unnest(['http_code', 'method_code4', 'agent_code4']) AS feature,
            unnest([http_code, {code("http_method", 4)}, {code("user_agent", 4)}]) AS feature_value
        FROM {events} WHERE http_code IS NOT NULL AND http_method IS NOT NULL AND user_agent IS NOT NULL)"""


def bayes_model(samples: str) -> str:
    return f"""(
        WITH counts AS (
            SELECT feature, feature_value, unnest([0, 1]) AS malicious,
                unnest([count(*) FILTER (v.malicious = 0), count(*) FILTER (v.malicious = 1)]) AS samples
            FROM {bayes_values(samples)} AS v GROUP BY feature, feature_value)
        SELECT *, sum(samples) OVER same_class AS class_rows, class_rows + count(*) OVER same_class AS denominator,
            ln((samples + 1) / denominator) AS log_likelihood,
            ln(nullif(class_rows, 0) / sum(samples) OVER (PARTITION BY feature)) AS log_prior
        FROM counts WINDOW same_class AS (PARTITION BY feature, malicious) QUALIFY class_rows > 0)"""


def bayes_probability(samples: str, events: str, key: str) -> str:
    return f"""(
        WITH model AS {bayes_model(samples)},
        weights AS (
            SELECT {key}, malicious, class_rows * product((coalesce(samples, 0) + 1) / c.denominator) AS weight
            FROM (SELECT {key}, feature, feature_value FROM {bayes_values(events)})
            JOIN (SELECT DISTINCT feature, malicious, class_rows, denominator FROM model) AS c USING (feature)
            LEFT JOIN model USING (feature, feature_value, malicious, class_rows)
            GROUP BY {key}, malicious, class_rows)
        SELECT {key}, sum(weight * malicious) / sum(weight) AS probability FROM weights GROUP BY ALL)"""


def chart_points(
    popular_rows: str,
    latency_rows: str,
    malicious_rows: str,
    malicious_series: dict[str, str],
) -> str:
    return f"""(
        SELECT *, window_end_ms / 1000 AS x FROM (
            SELECT 'popular' AS chart, site_section AS series, window_end_ms, hits::DOUBLE AS y FROM {popular_rows}
            UNION ALL
            SELECT 'latency', unnest(['min', 'max', 'avg']), window_end_ms, unnest([min_ms, max_ms, avg_ms])
            FROM {latency_rows}
            UNION ALL
            SELECT 'malicious', unnest({list(malicious_series)}), window_end_ms,
                unnest([{", ".join(malicious_series.values())}])
            FROM {malicious_rows}))"""
