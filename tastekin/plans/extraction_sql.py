"""DuckDB reference query for listing extraction. HTML parsing cannot be expressed in plain SQL."""

LISTINGS_CTES = """listings AS (
    SELECT fetch_id, url, CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END
        END AS data
    FROM listing_pages),
listed AS (
    SELECT fetch_id, position, element ->> '$.id' AS id, element ->> '$.title' AS title,
        element ->> '$.url' AS url, element ->> '$.cover' AS cover
    FROM (SELECT fetch_id, (generate_subscripts(data, 1) - 1)::INT AS position,
        unnest(data) AS element FROM listings))"""

EXTRACT_LISTINGS = f"WITH {LISTINGS_CTES} FROM listed"
