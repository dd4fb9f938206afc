"""Reference SQL (DuckDB dialect) stating what the core jobs return.

Each constant is a complete query over the input tables registered as views
under their own names. The test suite runs them in DuckDB and compares the
rows with the Spark jobs. Dialect notes: RE2 has no ``\\p{javaWhitespace}``,
so the blank test spells out the whitespace class; ascending orders name
``NULLS FIRST`` as Spark does by default.
"""

from __future__ import annotations

# Shared definitions: dictionaries without headers, parsed and latest per id;
# parsed log lines; the enriched log; flattened pages; hits; guest entries.
PRELUDE = r"""
WITH
kw_fields AS (
  SELECT source_file, line_no, line,
         regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f
  FROM keyword_dict_lines
  WHERE line <> (SELECT line FROM keyword_dict_lines ORDER BY source_file, line_no LIMIT 1)
),
kw_parsed AS (
  SELECT source_file, line_no, TRY_CAST(f[1] AS BIGINT) AS tags_id,
         CASE WHEN regexp_replace(f[2], ',+$', '') = '' THEN []::VARCHAR[]
              ELSE list_sort(list_distinct(string_split(regexp_replace(f[2], ',+$', ''), ','))) END AS keywords
  FROM kw_fields
  WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
),
kw_latest AS (
  SELECT tags_id, keywords FROM kw_parsed
  QUALIFY row_number() OVER (PARTITION BY tags_id ORDER BY source_file DESC, line_no DESC) = 1
),
city_fields AS (
  SELECT source_file, line_no, line,
         regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f
  FROM city_dict_lines
  WHERE line <> (SELECT line FROM city_dict_lines ORDER BY source_file, line_no LIMIT 1)
),
city_parsed AS (
  SELECT source_file, line_no, TRY_CAST(f[1] AS INTEGER) AS city_id, f[2] AS city
  FROM city_fields
  WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
),
city_latest AS (
  SELECT city_id, city FROM city_parsed
  QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY source_file DESC, line_no DESC) = 1
),
log_fields AS (
  SELECT source_file, line_no, line,
         regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f
  FROM bid_log_lines
),
log_parsed AS (
  SELECT source_file, line_no, line, substr(f[2], 1, 8) AS day,
         TRY_CAST(f[-15] AS INTEGER) AS city_id, TRY_CAST(f[-2] AS BIGINT) AS tags_id
  FROM log_fields
  WHERE len(f) >= 15 AND length(f[2]) >= 8
    AND regexp_full_match(f[-15], '[+-]?[0-9]+') AND TRY_CAST(f[-15] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[-2], '[+-]?[0-9]+') AND TRY_CAST(f[-2] AS BIGINT) IS NOT NULL
),
enriched AS (
  SELECT l.source_file, l.line_no, l.line, l.day, l.city_id, l.tags_id, k.keywords, c.city
  FROM log_parsed l LEFT JOIN kw_latest k ON l.tags_id = k.tags_id
  LEFT JOIN city_latest c ON l.city_id = c.city_id
),
log_keywords AS (
  SELECT DISTINCT unnest(keywords) AS keyword FROM enriched WHERE keywords IS NOT NULL
),
found AS (
  SELECT keyword, page_no, fetched_at, e.id AS event_id, e.name AS name, e.description AS description,
         e.attending_count AS attending_count, e.start_time AS start_time, e.place.location.city AS city
  FROM (SELECT keyword, page_no, fetched_at, unnest(data) AS e FROM event_pages)
  WHERE e IS NOT NULL
),
hits AS (
  SELECT keyword, event_id, name, description, attending_count, start_time,
         coalesce(strftime(timezone('UTC', start_time), '%Y-%m-%d'), '1990-01-01') AS day,
         coalesce(city, 'unknown') AS city
  FROM found
  WHERE event_id IS NOT NULL AND keyword IN (SELECT keyword FROM log_keywords)
  QUALIFY row_number() OVER (PARTITION BY keyword, event_id ORDER BY fetched_at DESC) = 1
),
hit_words AS (
  SELECT keyword, day, city,
         unnest(regexp_split_to_array(regexp_replace(description, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')) AS token
  FROM hits
  WHERE regexp_matches(description,
    '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
),
merged AS (
  SELECT keyword, day, city, token, count(*)::BIGINT AS n FROM hit_words GROUP BY ALL
),
ranked_tokens AS (
  SELECT keyword, day, city, token, n,
         row_number() OVER (PARTITION BY keyword, day, city ORDER BY n DESC, token)::BIGINT AS rank
  FROM merged
),
attendance AS (
  SELECT event_id, g.id AS attendee_id, g.name AS attendee_name
  FROM (SELECT event_id, unnest(data) AS g FROM (SELECT DISTINCT event_id, page_no, fetched_at, data FROM attendee_pages))
  WHERE g IS NOT NULL
),
hit_guests AS (
  SELECT h.keyword, h.event_id, a.attendee_id, a.attendee_name
  FROM hits h JOIN attendance a ON h.event_id = a.event_id
),
guest_counts AS (
  SELECT attendee_id, attendee_name, count(*)::BIGINT AS occurrences FROM hit_guests GROUP BY ALL
),
kw_terms AS (
  SELECT keyword, unnest(list_distinct(list_transform(regexp_extract_all(keyword, '[\p{L}\p{Nd}]+'), lambda t: lower(t)))) AS term
  FROM log_keywords
),
needed AS (SELECT keyword, count(*) AS needed FROM kw_terms GROUP BY ALL),
ev_terms AS (
  SELECT event_id, unnest(list_distinct(list_transform(
           regexp_extract_all(concat_ws(' ', name, description), '[\p{L}\p{Nd}]+'), lambda t: lower(t)))) AS term
  FROM event_catalogue
),
shared AS (
  SELECT k.keyword, e.event_id, count(*) AS shared
  FROM kw_terms k JOIN ev_terms e ON k.term = e.term GROUP BY k.keyword, e.event_id
),
matched AS (
  SELECT s.keyword, s.event_id FROM shared s JOIN needed n ON s.keyword = n.keyword WHERE s.shared = n.needed
),
search_hits AS (
  SELECT m.keyword, m.event_id, c.name, c.description, c.attending_count, c.start_time,
         c.place.location.city AS raw_city,
         coalesce(strftime(timezone('UTC', c.start_time), '%Y-%m-%d'), '1990-01-01') AS day,
         coalesce(c.place.location.city, 'unknown') AS city
  FROM matched m JOIN event_catalogue c ON m.event_id = c.event_id
),
catalogue_words AS (
  SELECT event_id,
         unnest(regexp_split_to_array(regexp_replace(description, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')) AS token
  FROM event_catalogue
  WHERE regexp_matches(description,
    '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
),
catalogue_token_counts AS (
  SELECT event_id, token, count(*)::BIGINT AS n FROM catalogue_words GROUP BY ALL
),
day_city_keywords AS (
  SELECT day, city, list_sort(list_distinct(list(keyword))) AS keywords
  FROM (SELECT day, city, unnest(CASE WHEN keywords IS NULL OR len(keywords) = 0
                                      THEN [NULL]::VARCHAR[] ELSE keywords END) AS keyword
        FROM enriched)
  GROUP BY day, city
),
event_report AS (
  SELECT v.keyword, v.day, v.city, v.total_visitors, coalesce(t.top_tokens, []) AS top_tokens
  FROM (SELECT keyword, day, city, sum(coalesce(attending_count, 0))::BIGINT AS total_visitors
        FROM hits GROUP BY ALL) v
  LEFT JOIN (SELECT keyword, day, city, list({'token': token, 'n': n} ORDER BY rank) AS top_tokens
             FROM ranked_tokens WHERE rank <= 10 GROUP BY ALL) t
    ON v.keyword = t.keyword AND v.day = t.day AND v.city = t.city
)
"""

PARSE_KEYWORD_DICTIONARY_SQL = PRELUDE + "SELECT source_file, line_no, tags_id, keywords FROM kw_parsed"

KEYWORD_DICTIONARY_LATEST_SQL = PRELUDE + "SELECT tags_id, keywords FROM kw_latest"

PARSE_CITY_DICTIONARY_SQL = PRELUDE + "SELECT source_file, line_no, city_id, city FROM city_parsed"

CITY_DICTIONARY_LATEST_SQL = PRELUDE + "SELECT city_id, city FROM city_latest"

PARSE_LOG_LINES_SQL = PRELUDE + "SELECT source_file, line_no, day, city_id, tags_id FROM log_parsed"

ENRICHED_LOG_SQL = PRELUDE + (
    "SELECT source_file, line_no, day, city_id, tags_id, keywords, city FROM enriched"
)

DISTINCT_KEYWORDS_SQL = PRELUDE + "SELECT keyword FROM log_keywords"

DAILY_CITY_KEYWORDS_REPORT_SQL = PRELUDE + "SELECT day, city, keywords FROM day_city_keywords"

HITS_FROM_PAGES_SQL = PRELUDE + (
    "SELECT keyword, event_id, name, description, attending_count, start_time, day, city FROM hits"
)

VISITORS_BY_KEYWORD_DAY_CITY_SQL = PRELUDE + r"""
SELECT keyword, day, city, sum(coalesce(attending_count, 0))::BIGINT AS total_visitors
FROM hits GROUP BY ALL
"""

MERGE_TOKEN_COUNTS_SQL = PRELUDE + "SELECT keyword, day, city, token, n FROM merged"

TOP_TOKENS_SQL = PRELUDE + "SELECT keyword, day, city, rank, token, n FROM ranked_tokens WHERE rank <= 10"

KEYWORD_EVENT_REPORT_FROM_PAGES_SQL = PRELUDE + "SELECT keyword, day, city, total_visitors, top_tokens FROM event_report"

EVENT_TOKEN_COUNTS_SQL = PRELUDE + r"""
SELECT event_id, token, count(*)::BIGINT AS n
FROM (SELECT event_id,
             unnest(regexp_split_to_array(regexp_replace(description, '[ \t\n\x0B\f\r]+$', ''),
                                          '[ \t\n\x0B\f\r]+')) AS token
      FROM event_catalogue
      WHERE regexp_matches(description,
        '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))
GROUP BY ALL
"""

READ_ATTENDEE_PAGES_SQL = PRELUDE + "SELECT event_id, attendee_id, attendee_name FROM attendance"

JOIN_ATTENDEES_SQL = PRELUDE + "SELECT keyword, event_id, attendee_id, attendee_name FROM hit_guests"

ALL_ATTENDEE_COUNTS_VIEW_SQL = PRELUDE + "SELECT attendee_id, attendee_name, occurrences FROM guest_counts"

SORT_ATTENDEES_SQL = PRELUDE + r"""
SELECT row_number() OVER (ORDER BY occurrences DESC, attendee_id ASC NULLS FIRST,
                                   attendee_name ASC NULLS FIRST)::BIGINT AS rank,
       attendee_id, attendee_name, occurrences
FROM guest_counts
"""

TOP_ATTENDEES_REPORT_SQL = SORT_ATTENDEES_SQL.replace("FROM guest_counts\n", "FROM guest_counts\nQUALIFY rank <= 20\n")

SEARCH_EVENTS_SQL = PRELUDE + r"""
SELECT keyword, event_id, name, description, attending_count, start_time, raw_city AS city FROM search_hits
"""

QUARANTINE_MALFORMED_LINES_SQL = PRELUDE + r"""
SELECT 'log' AS source, source_file, line_no, line,
       CASE WHEN len(f) < 15 THEN 'too_few_tokens'
            WHEN length(f[2]) < 8 THEN 'bad_timestamp'
            WHEN NOT regexp_full_match(f[-15], '[+-]?[0-9]+') OR TRY_CAST(f[-15] AS INTEGER) IS NULL THEN 'bad_city_id'
            ELSE 'bad_keyword_set_id' END AS reason
FROM log_fields
WHERE NOT (len(f) >= 15 AND length(f[2]) >= 8
    AND regexp_full_match(f[-15], '[+-]?[0-9]+') AND TRY_CAST(f[-15] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[-2], '[+-]?[0-9]+') AND TRY_CAST(f[-2] AS BIGINT) IS NOT NULL)
UNION ALL
SELECT 'keyword_dict', source_file, line_no, line,
       CASE WHEN len(f) < 2 THEN 'too_few_tokens' ELSE 'bad_id' END
FROM kw_fields
WHERE NOT (len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
UNION ALL
SELECT 'city_dict', source_file, line_no, line,
       CASE WHEN len(f) < 2 THEN 'too_few_tokens' ELSE 'bad_id' END
FROM city_fields
WHERE NOT (len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL)
"""

KEYWORD_MENTIONS_BY_DAY_SQL = PRELUDE + r"""
SELECT day, keyword, count(DISTINCT line)::BIGINT AS lines
FROM (SELECT day, line, unnest(keywords) AS keyword FROM enriched WHERE keywords IS NOT NULL)
GROUP BY ALL
"""

LOG_LINES_BY_DAY_CITY_SQL = PRELUDE + r"""
SELECT day, city, count(DISTINCT line)::BIGINT AS lines, count(DISTINCT tags_id)::BIGINT AS keyword_sets
FROM enriched GROUP BY ALL
"""

UNKNOWN_REFERENCE_LINES_SQL = PRELUDE + r"""
SELECT day, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE keywords IS NULL)::BIGINT AS unknown_keyword_set,
       count(*) FILTER (WHERE city IS NULL)::BIGINT AS unknown_city
FROM enriched GROUP BY ALL
"""

NEW_KEYWORDS_BY_DAY_SQL = PRELUDE + r"""
SELECT keyword, min(day) AS first_day
FROM (SELECT day, unnest(keywords) AS keyword FROM enriched WHERE keywords IS NOT NULL)
GROUP BY ALL
"""

DROP_DICTIONARY_HEADER_LINES_SQL = PRELUDE + r"""
SELECT 'keyword' AS dictionary, source_file, line_no, line FROM kw_fields
UNION ALL
SELECT 'city', source_file, line_no, line FROM city_fields
"""

READ_EVENT_PAGES_SQL = PRELUDE + r"""
SELECT keyword, page_no, fetched_at, event_id, name, description, attending_count, start_time, city FROM found
"""

DERIVE_EVENT_DAY_SQL = PRELUDE + r"""
SELECT event_id, coalesce(strftime(timezone('UTC', start_time), '%Y-%m-%d'), '1990-01-01') AS day FROM event_catalogue
"""

DEFAULT_EVENT_CITY_SQL = PRELUDE + r"""
SELECT event_id, coalesce(place.location.city, 'unknown') AS city FROM event_catalogue
"""

HITS_FROM_SEARCH_SQL = PRELUDE + r"""
SELECT keyword, event_id, name, description, attending_count, start_time, day, city FROM search_hits
"""

KEYWORD_EVENT_REPORT_FROM_CATALOGUE_SQL = PRELUDE + r""",
search_merged AS (
  SELECT h.keyword, h.day, h.city, t.token, sum(t.n)::BIGINT AS n
  FROM search_hits h JOIN catalogue_token_counts t ON h.event_id = t.event_id GROUP BY ALL
),
search_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY keyword, day, city ORDER BY n DESC, token) AS rank FROM search_merged
)
SELECT v.keyword, v.day, v.city, v.total_visitors, coalesce(t.top_tokens, []) AS top_tokens
FROM (SELECT keyword, day, city, sum(coalesce(attending_count, 0))::BIGINT AS total_visitors
      FROM search_hits GROUP BY ALL) v
LEFT JOIN (SELECT keyword, day, city, list({'token': token, 'n': n} ORDER BY rank) AS top_tokens
           FROM search_ranked WHERE rank <= 10 GROUP BY ALL) t
  ON v.keyword = t.keyword AND v.day = t.day AND v.city = t.city
"""

LEGACY_DAY_PATTERN_EVENT_REPORT_SQL = PRELUDE.replace("'%Y-%m-%d'", "'%Y-%M-%d'") + (
    "SELECT keyword, day, city, total_visitors, top_tokens FROM event_report"
)

EVENTS_BY_KEYWORD_FLATTEN_SQL = PRELUDE + r"""
SELECT keyword, event_id, name, attending_count, day, city FROM hits
"""

DUPLICATE_DICTIONARY_IDS_SQL = PRELUDE + r"""
SELECT 'keyword' AS dictionary, tags_id AS id, count(*)::BIGINT AS lines,
       (list(source_file ORDER BY source_file DESC, line_no DESC))[1] AS winner_file,
       (list(line_no ORDER BY source_file DESC, line_no DESC))[1] AS winner_line_no
FROM kw_parsed GROUP BY tags_id HAVING count(*) >= 2
UNION ALL
SELECT 'city', city_id::BIGINT, count(*)::BIGINT,
       (list(source_file ORDER BY source_file DESC, line_no DESC))[1],
       (list(line_no ORDER BY source_file DESC, line_no DESC))[1]
FROM city_parsed GROUP BY city_id HAVING count(*) >= 2
"""

CITY_NAME_COLLISIONS_SQL = PRELUDE + r"""
SELECT city, list_sort(list(city_id)) AS city_ids, count(*)::BIGINT AS ids
FROM city_latest WHERE city IS NOT NULL GROUP BY city HAVING count(*) >= 2
"""

LATE_LOG_LINES_SQL = PRELUDE + r"""
SELECT source_file, line_no, day, arrival_day, date_diff('day', d, a)::INTEGER AS days_late
FROM (SELECT source_file, line_no, day, split_part(source_file, '/', 2) AS arrival_day,
             try_strptime(day, '%Y%m%d')::DATE AS d,
             try_strptime(split_part(source_file, '/', 2), '%Y%m%d')::DATE AS a
      FROM log_parsed)
WHERE d < a
"""

REPEATED_LOG_LINES_SQL = PRELUDE + r"""
SELECT line, count(*)::BIGINT AS copies,
       (list(source_file ORDER BY source_file, line_no))[1] AS first_file,
       (list(line_no ORDER BY source_file, line_no))[1] AS first_line_no
FROM bid_log_lines GROUP BY line HAVING count(*) >= 2
"""

REPEATED_PAGES_SQL = PRELUDE + r"""
SELECT 'event' AS source, keyword AS subject, page_no, fetched_at, count(*)::BIGINT AS copies
FROM event_pages GROUP BY keyword, page_no, fetched_at, data HAVING count(*) >= 2
UNION ALL
SELECT 'attendee', event_id, page_no, fetched_at, count(*)::BIGINT
FROM attendee_pages GROUP BY event_id, page_no, fetched_at, data HAVING count(*) >= 2
"""

ATTENDEE_NAME_COLLISIONS_SQL = PRELUDE + r"""
SELECT attendee_name, count(DISTINCT attendee_id)::BIGINT AS ids
FROM attendance WHERE attendee_id IS NOT NULL AND attendee_name IS NOT NULL
GROUP BY attendee_name HAVING count(DISTINCT attendee_id) >= 2
"""

GUEST_CITY_CLASHES_SQL = PRELUDE + r"""
SELECT attendee_id, sum(events)::BIGINT AS events, count(*) FILTER (WHERE cities >= 2)::BIGINT AS clash_days,
       max(cities)::BIGINT AS most_cities
FROM (SELECT a.attendee_id, timezone('UTC', c.start_time)::DATE AS day, count(DISTINCT c.event_id) AS events,
             count(DISTINCT c.place.location.city) AS cities
      FROM attendance a JOIN event_catalogue c ON a.event_id = c.event_id
      WHERE a.attendee_id IS NOT NULL AND c.start_time IS NOT NULL AND c.place.location.city <> ''
      GROUP BY ALL)
GROUP BY attendee_id HAVING max(cities) >= 2
"""

TRENDING_KEYWORDS_SQL = PRELUDE + r"""
, texts AS (
  SELECT DISTINCT day, strptime(day, '%Y%m%d')::DATE AS d, line, keywords FROM enriched
  WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
),
totals AS (SELECT d, count(*) AS n FROM texts GROUP BY d),
mentions AS (
  SELECT day, d, keyword, count(*)::BIGINT AS lines FROM (SELECT day, d, unnest(keywords) AS keyword FROM texts) GROUP BY ALL
),
shares AS (
  SELECT m.day, m.keyword, m.lines, t.n,
         (SELECT coalesce(sum(e.lines), 0) FROM mentions e WHERE e.keyword = m.keyword AND e.d BETWEEN m.d - 7 AND m.d - 1) AS before,
         (SELECT sum(e.n) FROM totals e WHERE e.d BETWEEN m.d - 7 AND m.d - 1) AS all_before
  FROM mentions m JOIN totals t ON m.d = t.d
)
SELECT day, keyword, lines, CASE WHEN before > 0 THEN (lines / n) / (before / all_before) END AS lift
FROM shares WHERE lines >= 10 AND all_before > 0 AND lines * all_before >= 2 * before * n
"""

EVENT_ATTENDANCE_GAP_SQL = PRELUDE + r"""
SELECT c.event_id, c.attending_count AS declared, coalesce(l.listed, 0)::BIGINT AS listed,
       c.attending_count - coalesce(l.listed, 0) AS gap
FROM event_catalogue c
LEFT JOIN (SELECT event_id, count(DISTINCT attendee_id) AS listed FROM attendance GROUP BY event_id) l
  ON c.event_id = l.event_id
"""

SEARCH_VS_RECORDED_HITS_SQL = PRELUDE + r""",
both_sets AS (
  SELECT coalesce(s.keyword, p.keyword) AS keyword, s.event_id AS in_search, p.event_id AS in_pages
  FROM matched s FULL JOIN (SELECT keyword, event_id FROM hits) p
    ON s.keyword = p.keyword AND s.event_id = p.event_id
)
SELECT k.keyword,
       count(*) FILTER (WHERE in_search IS NOT NULL AND in_pages IS NOT NULL)::BIGINT AS both,
       count(*) FILTER (WHERE in_search IS NOT NULL AND in_pages IS NULL)::BIGINT AS search_only,
       count(*) FILTER (WHERE in_search IS NULL AND in_pages IS NOT NULL)::BIGINT AS pages_only
FROM log_keywords k LEFT JOIN both_sets b ON b.keyword = k.keyword
GROUP BY k.keyword
"""

TOP_KEYWORDS_PER_CITY_SQL = PRELUDE + r"""
SELECT city, rank, keyword, mentions FROM (
  SELECT city, keyword, mentions,
         row_number() OVER (PARTITION BY city ORDER BY mentions DESC, keyword)::BIGINT AS rank
  FROM (SELECT city, keyword, count(DISTINCT line)::BIGINT AS mentions
        FROM (SELECT city, line, unnest(keywords) AS keyword FROM enriched WHERE keywords IS NOT NULL)
        GROUP BY ALL))
WHERE rank <= 10
"""

KEYWORD_VISITOR_RANKING_SQL = PRELUDE + r"""
SELECT keyword, events, total_visitors,
       row_number() OVER (ORDER BY total_visitors DESC, keyword)::BIGINT AS rank
FROM (SELECT keyword, count(*)::BIGINT AS events, sum(coalesce(attending_count, 0))::BIGINT AS total_visitors
      FROM hits GROUP BY keyword)
"""

GLOBAL_TOP_TOKENS_SQL = PRELUDE + r"""
SELECT rank, token, n FROM (
  SELECT token, n, row_number() OVER (ORDER BY n DESC, token)::BIGINT AS rank
  FROM (SELECT token, sum(n)::BIGINT AS n FROM catalogue_token_counts
        WHERE event_id IN (SELECT event_id FROM hits) GROUP BY token))
WHERE rank <= 100
"""

ATTENDEES_PER_KEYWORD_SQL = PRELUDE + r"""
SELECT keyword, rank, attendee_id, attendee_name, events FROM (
  SELECT keyword, attendee_id, attendee_name, events,
         row_number() OVER (PARTITION BY keyword ORDER BY events DESC, attendee_id,
                            attendee_name NULLS FIRST)::BIGINT AS rank
  FROM (SELECT keyword, attendee_id, attendee_name, count(DISTINCT event_id)::BIGINT AS events
        FROM hit_guests WHERE attendee_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""

TOP_ATTENDEES_BY_NAME_SQL = PRELUDE + r"""
SELECT rank, attendee_name, occurrences, ids FROM (
  SELECT attendee_name, occurrences, ids,
         row_number() OVER (ORDER BY occurrences DESC, attendee_name NULLS FIRST)::BIGINT AS rank
  FROM (SELECT attendee_name, count(*)::BIGINT AS occurrences, count(DISTINCT attendee_id)::BIGINT AS ids
        FROM hit_guests GROUP BY attendee_name))
WHERE rank <= 20
"""

KEYWORD_TRAFFIC_EVENT_COVERAGE_SQL = PRELUDE + r"""
SELECT day, count(DISTINCT line)::BIGINT AS lines,
       count(DISTINCT CASE WHEN len(list_intersect(coalesce(keywords, []),
                                 (SELECT list(DISTINCT keyword) FROM hits))) > 0 THEN line END)::BIGINT AS covered
FROM enriched GROUP BY day
"""

KEYWORD_REPORT_TEXT_EXPORT_SQL = PRELUDE + r"""
SELECT 'City : ' || coalesce(city, 'null') || ' and date : ' || day || ' have next tags: '
       || array_to_string(list_transform(keywords, lambda k: k || ' '), '') AS line
FROM day_city_keywords
"""

EVENT_REPORT_TEXT_EXPORT_SQL = PRELUDE + r"""
SELECT 'KEYWORD : ' || keyword || ' DAY : ' || day || ' CITY : ' || city
       || ' TOTAL_AMOUNT_OF_VISITORS : ' || total_visitors::VARCHAR || ' TOKEN_MAP : '
       || array_to_string(list_transform(top_tokens, lambda e: e.token || ' ' || e.n::VARCHAR || ' | '), '') AS line
FROM event_report
"""

# Query name -> reference SQL.

# Raw responses, told by their structure; the latest fetch counts per keyword and event.
RESPONSES = PRELUDE + r"""
, responses AS (
  SELECT line, TRY_CAST(line AS JSON) AS j FROM (SELECT DISTINCT line FROM api_response_lines)
  WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.data') = 'ARRAY'
),
searches AS (
  SELECT j->>'$.keyword' AS keyword, TRY_CAST(j->>'$.page_no' AS INTEGER) AS page_no, j->'$.data[*]' AS data,
         strptime(j->>'$.fetched_at', '%Y-%m-%dT%H:%M:%S%z') AS fetched_at, (j->>'$.paging.next') IS NOT NULL AS more
  FROM responses WHERE json_type(j, '$.keyword') = 'VARCHAR'
),
guest_lists AS (
  SELECT j->>'$.event_id' AS event_id, TRY_CAST(j->>'$.page_no' AS INTEGER) AS page_no, j->'$.data[*]' AS data,
         (j->>'$.paging.next') IS NOT NULL AS more
  FROM responses WHERE json_type(j, '$.event_id') = 'VARCHAR' AND coalesce(json_type(j, '$.keyword') <> 'VARCHAR', true)
),
search_rows AS (
  SELECT keyword, page_no, fetched_at, e->>'$.id' AS event_id, e->>'$.description' AS description,
         TRY_CAST(e->>'$.attending_count' AS BIGINT) AS attending_count,
         try_strptime(e->>'$.start_time', '%Y-%m-%dT%H:%M:%S%z') AS start_time, e->>'$.place.location.city' AS city
  FROM (SELECT keyword, page_no, fetched_at, unnest(data) AS e FROM searches)
  WHERE e->>'$.id' IS NOT NULL AND keyword IN (SELECT keyword FROM log_keywords)
),
response_hits AS (
  SELECT keyword, event_id, description, attending_count,
         coalesce(strftime(timezone('UTC', start_time), '%Y-%m-%d'), '1990-01-01') AS day, coalesce(city, 'unknown') AS city
  FROM search_rows QUALIFY row_number() OVER (PARTITION BY keyword, event_id ORDER BY fetched_at DESC NULLS LAST) = 1
)
"""

EVENT_REPORT_FROM_RESPONSES_SQL = RESPONSES + r"""
, response_words AS (
  SELECT keyword, day, city,
         unnest(regexp_split_to_array(regexp_replace(description, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')) AS token
  FROM response_hits
  WHERE regexp_matches(description,
    '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
),
response_ranks AS (
  SELECT keyword, day, city, token, count(*)::BIGINT AS n,
         row_number() OVER (PARTITION BY keyword, day, city ORDER BY count(*) DESC, token) AS rank
  FROM response_words GROUP BY keyword, day, city, token
)
SELECT v.keyword, v.day, v.city, v.total_visitors, coalesce(t.top_tokens, []) AS top_tokens
FROM (SELECT keyword, day, city, sum(coalesce(attending_count, 0))::BIGINT AS total_visitors
      FROM response_hits GROUP BY ALL) v
LEFT JOIN (SELECT keyword, day, city, list({'token': token, 'n': n} ORDER BY rank) AS top_tokens
           FROM response_ranks WHERE rank <= 10 GROUP BY ALL) t USING (keyword, day, city)
"""

GUEST_COUNTS_FROM_RESPONSES_SQL = RESPONSES + r"""
, guests AS (
  SELECT event_id, g->>'$.id' AS attendee_id, g->>'$.name' AS attendee_name
  FROM (SELECT event_id, unnest(data) AS g FROM guest_lists) WHERE json_type(g) <> 'NULL'
),
counted AS (
  SELECT attendee_id, attendee_name, count(*)::BIGINT AS occurrences
  FROM response_hits JOIN guests USING (event_id) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY occurrences DESC, attendee_id ASC NULLS FIRST, attendee_name ASC NULLS FIRST)::BIGINT AS rank,
       attendee_id, attendee_name, occurrences
FROM counted
"""

FETCH_WORKLIST_SQL = RESPONSES + r"""
, subjects AS (
  SELECT 'search' AS kind, keyword AS subject FROM log_keywords
  UNION SELECT 'guests', event_id FROM search_rows WHERE page_no IS NOT NULL
),
pages AS (
  SELECT 'search' AS kind, keyword AS subject, page_no, bool_and(more) AS more FROM searches WHERE page_no IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'guests', event_id, page_no, bool_and(more) FROM guest_lists WHERE page_no IS NOT NULL GROUP BY ALL
),
ends AS (SELECT kind, subject, max(page_no) AS last, arg_max(more, page_no) AS more FROM pages GROUP BY ALL),
expected AS (
  SELECT kind, subject, unnest(range(0, coalesce(last + CASE WHEN more THEN 1 ELSE 0 END, 0) + 1))::INTEGER AS page_no
  FROM subjects LEFT JOIN ends USING (kind, subject)
)
SELECT kind, subject, page_no FROM expected ANTI JOIN pages USING (kind, subject, page_no)
"""

UPCOMING_LOCAL_EVENTS_SQL = PRELUDE + r"""
, traffic AS (
  SELECT DISTINCT day, city, keyword, TRY_CAST(try_strptime(day, '%Y%m%d') AS DATE) AS date
  FROM (SELECT day, city, unnest(keywords) AS keyword FROM enriched WHERE city IS NOT NULL)
  WHERE regexp_full_match(day, '[0-9]{8}')
)
SELECT t.day, t.city, t.keyword, h.event_id, h.name,
       (CAST(timezone('UTC', h.start_time) AS DATE) - t.date)::INTEGER AS days_ahead, h.attending_count
FROM traffic t JOIN hits h ON t.keyword = h.keyword AND t.city = regexp_extract(h.city, '^[^ \t\n\x0B\f\r]*')
WHERE h.start_time IS NOT NULL AND h.city <> 'unknown' AND CAST(timezone('UTC', h.start_time) AS DATE) - t.date BETWEEN 0 AND 6
"""

DISTINCTIVE_EVENT_WORDS_SQL = PRELUDE + r"""
, event_terms AS (
  SELECT event_id, unnest(list_distinct(list_transform(regexp_extract_all(description, '[\p{L}\p{Nd}]+'), lambda t: lower(t)))) AS term
  FROM event_catalogue WHERE event_id IN (SELECT event_id FROM hits)
),
found_in AS (SELECT term, count(*) AS df, (SELECT count(DISTINCT event_id) FROM event_terms) AS n FROM event_terms GROUP BY term),
scored AS (
  SELECT keyword, term, count(*)::BIGINT AS events, round(count(*) * ln(any_value(n) / any_value(df)), 6) AS score
  FROM hits JOIN event_terms USING (event_id) JOIN found_in USING (term) GROUP BY keyword, term
)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY score DESC, term)::BIGINT AS rank, term, events, score
FROM scored QUALIFY rank <= 10
"""

ADVERTISER_KEYWORD_SPEND_SQL = PRELUDE + r"""
, impressions AS (
  SELECT DISTINCT line, day, keywords, regexp_extract(rtrim(line, e' \t\n\x0B\f\r'), '[^ \t\n\x0B\f\r]+$') AS advertiser_id,
         regexp_extract(rtrim(line, e' \t\n\x0B\f\r'), '([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r]+$', 1) AS price
  FROM enriched WHERE keywords IS NOT NULL
)
SELECT day, advertiser_id, keyword, count(*)::BIGINT AS lines,
       sum(CASE WHEN regexp_full_match(price, '[0-9]+') THEN coalesce(TRY_CAST(price AS BIGINT), 0) ELSE 0 END)::BIGINT AS paid
FROM (SELECT day, advertiser_id, price, unnest(keywords) AS keyword FROM impressions)
GROUP BY ALL
"""

REFERENCE_SQL = {
    "parse_keyword_dictionary": PARSE_KEYWORD_DICTIONARY_SQL,
    "keyword_dictionary_latest": KEYWORD_DICTIONARY_LATEST_SQL,
    "parse_city_dictionary": PARSE_CITY_DICTIONARY_SQL,
    "city_dictionary_latest": CITY_DICTIONARY_LATEST_SQL,
    "parse_log_lines": PARSE_LOG_LINES_SQL,
    "enriched_log": ENRICHED_LOG_SQL,
    "distinct_keywords": DISTINCT_KEYWORDS_SQL,
    "daily_city_keywords_report": DAILY_CITY_KEYWORDS_REPORT_SQL,
    "hits_from_pages": HITS_FROM_PAGES_SQL,
    "visitors_by_keyword_day_city": VISITORS_BY_KEYWORD_DAY_CITY_SQL,
    "merge_token_counts": MERGE_TOKEN_COUNTS_SQL,
    "top_tokens": TOP_TOKENS_SQL,
    "keyword_event_report_from_pages": KEYWORD_EVENT_REPORT_FROM_PAGES_SQL,
    "event_token_counts": EVENT_TOKEN_COUNTS_SQL,
    "read_attendee_pages": READ_ATTENDEE_PAGES_SQL,
    "join_attendees": JOIN_ATTENDEES_SQL,
    "all_attendee_counts_view": ALL_ATTENDEE_COUNTS_VIEW_SQL,
    "sort_attendees": SORT_ATTENDEES_SQL,
    "top_attendees_report": TOP_ATTENDEES_REPORT_SQL,
    "search_events": SEARCH_EVENTS_SQL,
    "quarantine_malformed_lines": QUARANTINE_MALFORMED_LINES_SQL,
    "keyword_mentions_by_day": KEYWORD_MENTIONS_BY_DAY_SQL,
    "log_lines_by_day_city": LOG_LINES_BY_DAY_CITY_SQL,
    "unknown_reference_lines": UNKNOWN_REFERENCE_LINES_SQL,
    "new_keywords_by_day": NEW_KEYWORDS_BY_DAY_SQL,
    "drop_dictionary_header_lines": DROP_DICTIONARY_HEADER_LINES_SQL,
    "read_event_pages": READ_EVENT_PAGES_SQL,
    "derive_event_day": DERIVE_EVENT_DAY_SQL,
    "default_event_city": DEFAULT_EVENT_CITY_SQL,
    "hits_from_search": HITS_FROM_SEARCH_SQL,
    "keyword_event_report_from_catalogue": KEYWORD_EVENT_REPORT_FROM_CATALOGUE_SQL,
    "legacy_day_pattern_event_report": LEGACY_DAY_PATTERN_EVENT_REPORT_SQL,
    "events_by_keyword_flatten": EVENTS_BY_KEYWORD_FLATTEN_SQL,
    "duplicate_dictionary_ids": DUPLICATE_DICTIONARY_IDS_SQL,
    "city_name_collisions": CITY_NAME_COLLISIONS_SQL,
    "late_log_lines": LATE_LOG_LINES_SQL,
    "repeated_log_lines": REPEATED_LOG_LINES_SQL,
    "repeated_pages": REPEATED_PAGES_SQL,
    "attendee_name_collisions": ATTENDEE_NAME_COLLISIONS_SQL,
    "guest_city_clashes": GUEST_CITY_CLASHES_SQL,
    "trending_keywords": TRENDING_KEYWORDS_SQL,
    "event_attendance_gap": EVENT_ATTENDANCE_GAP_SQL,
    "search_vs_recorded_hits": SEARCH_VS_RECORDED_HITS_SQL,
    "top_keywords_per_city": TOP_KEYWORDS_PER_CITY_SQL,
    "keyword_visitor_ranking": KEYWORD_VISITOR_RANKING_SQL,
    "global_top_tokens": GLOBAL_TOP_TOKENS_SQL,
    "attendees_per_keyword": ATTENDEES_PER_KEYWORD_SQL,
    "top_attendees_by_name": TOP_ATTENDEES_BY_NAME_SQL,
    "keyword_traffic_event_coverage": KEYWORD_TRAFFIC_EVENT_COVERAGE_SQL,
    "keyword_report_text_export": KEYWORD_REPORT_TEXT_EXPORT_SQL,
    "event_report_text_export": EVENT_REPORT_TEXT_EXPORT_SQL,
    "event_report_from_responses": EVENT_REPORT_FROM_RESPONSES_SQL,
    "guest_counts_from_responses": GUEST_COUNTS_FROM_RESPONSES_SQL,
    "fetch_worklist": FETCH_WORKLIST_SQL,
    "upcoming_local_events": UPCOMING_LOCAL_EVENTS_SQL,
    "distinctive_event_words": DISTINCTIVE_EVENT_WORDS_SQL,
    "advertiser_keyword_spend": ADVERTISER_KEYWORD_SPEND_SQL,
}
