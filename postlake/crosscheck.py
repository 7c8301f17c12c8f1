"""Reference DuckDB SQL for cross-checking query results on an independent engine.

Each statement lives in the ``sql`` directory next to its query. It is deliberately naive, using
fan-out joins and windows over entire partitions, and shares no code with the Spark version. It may
use the common table expressions (CTEs) below, which reimplement the cleaning rules.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _parse_integer_sql(expr: str, integer_type: str = "BIGINT") -> str:
    pattern = " *[+-]?[0-9]+ *"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {integer_type}), NULL)"


def _parse_decimal_sql(expr: str) -> str:
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    number = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def _parse_timestamp_sql(expr: str) -> str:
    ts = f"try_strptime({expr}, '%m/%d/%Y, %H:%M:%S')"
    return f"if(strftime({ts}, '%m/%d/%Y, %H:%M:%S') = {expr} AND year({ts}) > 0, {ts}, NULL)"


def _json_object_sql(expr: str) -> str:
    return (
        f"if(json_type(if(json_valid({expr}), {expr}, NULL)) = 'OBJECT', {expr}, NULL)"
    )


def _record_number_sql(topic_col: str) -> str:
    return _parse_integer_sql(
        f"if({topic_col} = 'pin', record ->> 'index', record ->> 'ind')"
    )


def _extract_fields_sql(messages_cte: str, topic: str, fields: str) -> str:
    select_list = ", ".join(
        f"record ->> '{field}' AS {field}" for field in fields.split()
    )
    return f"(SELECT *, {select_list} FROM {messages_cte} WHERE topic = '{topic}')"


_POST_FIELDS = (
    "unique_id title description poster_name follower_count tag_list is_image_or_video "
    "image_src save_location category"
)
_CLEAN_POSTS_SQL = """
    SELECT * REPLACE (
        nullif(unique_id, '') AS unique_id,
        nullif(nullif(title, ''), 'No Title Data Available') AS title,
        nullif(nullif(description, ''), 'No description available Story format') AS description,
        CASE WHEN regexp_full_match(follower_count, '[0-9]+([.][0-9]+)?[kM]?') THEN CAST(
            rtrim(follower_count, 'kM')
            || CASE follower_count[-1] WHEN 'k' THEN 'e3' WHEN 'M' THEN 'e6' ELSE '' END AS DOUBLE
        ) END AS follower_count,
        nullif(poster_name, '') AS poster_name,
        nullif(nullif(tag_list, ''), 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e') AS tag_list,
        nullif(is_image_or_video, '') AS is_image_or_video,
        nullif(nullif(image_src, ''), 'Image src error.') AS image_src,
        replace(nullif(save_location, ''), 'Local save in ', '') AS save_location,
        nullif(category, '') AS category
    ) FROM """
_CLEAN_LOCATIONS_SQL = f"""
    SELECT * REPLACE (
        nullif(country, '') AS country,
        {_parse_decimal_sql("latitude")} AS latitude,
        {_parse_decimal_sql("longitude")} AS longitude,
        {_parse_timestamp_sql("timestamp")} AS timestamp
    ), year({_parse_timestamp_sql("timestamp")})::INT AS post_year FROM """
_CLEAN_USERS_SQL = f"""
    SELECT * REPLACE ({_parse_integer_sql("age", "INT")} AS age, {_parse_timestamp_sql("date_joined")} AS date_joined),
        concat_ws(' ', nullif(first_name, ''), nullif(last_name, '')) AS user_name,
        year({_parse_timestamp_sql("date_joined")})::INT AS year_joined,
        {_parse_integer_sql("age", "INT")} AS years,
        CASE WHEN years < 25 THEN '18-24' WHEN years < 36 THEN '25-35'
            WHEN years < 51 THEN '36-50' WHEN years >= 51 THEN '50+' END AS age_group
    FROM """


def _build_clean_table_ctes(prefix: str) -> dict[str, str]:
    messages_cte = f"{prefix}_messages"
    return {
        f"{prefix}_posts": _CLEAN_POSTS_SQL
        + _extract_fields_sql(messages_cte, "pin", _POST_FIELDS),
        f"{prefix}_locations": _CLEAN_LOCATIONS_SQL
        + _extract_fields_sql(
            messages_cte, "geo", "timestamp latitude longitude country"
        ),
        f"{prefix}_users": _CLEAN_USERS_SQL
        + _extract_fields_sql(
            messages_cte, "user", "first_name last_name age date_joined"
        ),
    }


# In dependency order: each CTE may reference earlier ones.
SHARED_CTES = {
    "cleaned_posts": _CLEAN_POSTS_SQL + "(SELECT index AS ind, * FROM raw_posts)",
    "cleaned_locations": _CLEAN_LOCATIONS_SQL + "raw_locations",
    "cleaned_users": _CLEAN_USERS_SQL + "raw_users",
    "landed_messages": f"""
        SELECT *, {_record_number_sql("topic")} AS ind
        FROM (SELECT *, {_json_object_sql("line")} AS record FROM topic_lines)""",
    "streamed_messages": f"""
        SELECT *, stream_name AS topic, {_record_number_sql("stream_name")} AS ind
        FROM (SELECT *, {_json_object_sql("try(decode(data))")} AS record FROM stream_records)""",
    **_build_clean_table_ctes("landed"),
    **_build_clean_table_ctes("streamed"),
    "request_objects": f"SELECT *, {_json_object_sql('body')} AS envelope FROM gateway_requests",
    "requested_messages": f"""
        SELECT *, {_record_number_sql("topic")} AS ind FROM (
            SELECT 'batch' AS route, request_id, url_path[9:] AS topic,
                element.value -> '$.value' AS record
            FROM request_objects, json_each(envelope -> '$.records') AS element
            WHERE http_method = 'POST' AND regexp_full_match(url_path, '/topics/(pin|geo|user)')
                AND json_type(envelope, '$.records') = 'ARRAY'
            UNION ALL
            SELECT 'stream', request_id, split_part(url_path, '/', 3), envelope -> '$.Data'
            FROM request_objects
            WHERE http_method = 'PUT'
                AND regexp_full_match(url_path, '/streams/(pin|geo|user)/record')
        ) WHERE json_type(record) = 'OBJECT'""",
    **_build_clean_table_ctes("requested"),
    "tag_uses": """
        SELECT * FROM (
            SELECT ind, category, unnest(list_distinct(
                list_transform(string_split(tag_list, ','), lambda piece: trim(piece, ' '))
            )) AS tag FROM cleaned_posts
        ) WHERE tag <> ''""",
    "grid_points": """
        SELECT ind, if(latitude = 90, 89, floor(latitude))::INT AS cell_lat,
            if(longitude = 180, -180, floor(longitude))::INT AS cell_lon
        FROM cleaned_locations
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180""",
}


def with_required_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on."""
    ctes: list[str] = []
    for name, definition in reversed(SHARED_CTES.items()):
        if re.search(rf"\b{name}\b", " ".join([statement, *ctes])):
            ctes.insert(0, f"{name} AS ({definition})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )


def load_expected_sql(package: str) -> dict[str, str]:
    """The complete statements of a package such as ``postlake.plans``, by query name."""
    return {
        path.name.removesuffix(".sql"): with_required_ctes(path.read_text("utf-8"))
        for path in sorted((files(package) / "sql").iterdir())
    }
