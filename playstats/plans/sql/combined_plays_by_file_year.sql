-- combined_plays_by_file_year: what the query returns, stated in DuckDB SQL.
WITH width AS (SELECT count(*) AS n FROM column_listing),
selected AS (
    SELECT * FROM event_lines WHERE file_name IN ('all2010.csv', 'all2011.csv', 'all2012.csv', 'all2013.csv', 'all2014.csv', 'all2015.csv', 'all2016.csv')
),
split_lines AS (
    SELECT s.*, regexp_full_match(s.line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*') AS well_formed,
           CASE WHEN regexp_full_match(s.line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*')
                THEN list_transform(regexp_extract_all(s.line || ',', '((?:"(?:[^"]|"")*"|[^,"]*)),', 1),
                                    lambda f: CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                                              WHEN f = '' THEN NULL ELSE f END)
           END AS fields
    FROM selected s
),
classified AS (
    -- fields by listing position: 1 game id, 2 event number, 10 event type, 11 hit value
    SELECT l.*,
           CASE WHEN l.line = '' THEN 'empty'
                WHEN NOT l.well_formed OR len(l.fields) <> (SELECT n FROM width) THEN 'malformed'
                WHEN NOT coalesce(regexp_full_match(substr(l.fields[1], 4, 8), '[0-9]{8}')
                                  AND substr(l.fields[1], 4, 4) <> '0000'
                                  AND try_strptime(substr(l.fields[1], 4, 8), '%Y%m%d') IS NOT NULL, false)
                     THEN 'bad_date'
                WHEN NOT ((l.fields[2] IS NULL OR l.fields[2] = '' OR (regexp_full_match(l.fields[2], '[+-]?[0-9]+') AND coalesce(TRY_CAST(l.fields[2] AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647, false))) AND (l.fields[10] IS NULL OR l.fields[10] = '' OR (regexp_full_match(l.fields[10], '[+-]?[0-9]+') AND coalesce(TRY_CAST(l.fields[10] AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647, false))) AND (l.fields[11] IS NULL OR l.fields[11] = '' OR (regexp_full_match(l.fields[11], '[+-]?[0-9]+') AND coalesce(TRY_CAST(l.fields[11] AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647, false))))
                     THEN 'bad_number'
           END AS reason
    FROM split_lines l
),
combined AS (
    SELECT fields[1] AS game_id, CAST(fields[2] AS INTEGER) AS event_number, fields[3] AS batter,
           fields[4] AS pitcher, fields[5] AS pitch_sequence, fields[6] AS pitcher_hand,
           fields[7] AS batted_ball_type, fields[8] AS fielded_by, fields[9] AS hit_location,
           CAST(fields[10] AS INTEGER) AS event_type, CAST(fields[11] AS INTEGER) AS hit_value,
           fields[12] AS event_text,
           CAST(strptime(substr(fields[1], 4, 8), '%Y%m%d') AS DATE) AS game_date,
           CAST(year(strptime(substr(fields[1], 4, 8), '%Y%m%d')) AS INTEGER) AS mlb_season,
           CAST(substr(file_name, 4, 4) AS INTEGER) AS file_year
    FROM classified WHERE reason IS NULL
)
SELECT game_id, event_number, batter, pitcher, pitch_sequence, pitcher_hand, batted_ball_type, fielded_by, hit_location, event_type, hit_value, event_text, game_date, mlb_season, file_year
FROM combined
