-- streaming_slump_alerts: what the query returns, stated in DuckDB SQL.
WITH glossary AS (
    -- one name per code: the event on the code's last glossary line, as written
    SELECT code, arg_max(event, line_no) AS event
    FROM event_glossary
    WHERE code IS NOT NULL
    GROUP BY code
),
game_days AS (
    -- what each loading date brought of a batter's game
    SELECT CAST(year(game_date) AS INTEGER) AS mlb_season, batter, game_date, game_id, day,
           sum(CASE WHEN hit_value > 0 THEN 1 ELSE 0 END) AS hits,
           sum(CASE WHEN event = 'so' THEN 1 ELSE 0 END) AS strikeouts
    FROM (SELECT e.*, g.event, CAST(e.loaded_at AT TIME ZONE 'UTC' AS DATE) AS day,
                 CAST(try_strptime(substr(e.game_id, 4, 8), '%Y%m%d') AS DATE) AS game_date
          FROM play_events e LEFT JOIN glossary g ON e.event_type = g.code)
    WHERE batter IS NOT NULL AND game_date IS NOT NULL
    GROUP BY ALL
),
days AS (SELECT DISTINCT mlb_season, batter, day FROM game_days),
known AS (
    -- every game as it was known on each of these dates
    SELECT d.mlb_season, d.batter, d.day, g.game_date, g.game_id,
           sum(g.hits) AS hits, sum(g.strikeouts) AS strikeouts
    FROM days d JOIN game_days g ON g.mlb_season = d.mlb_season AND g.batter = d.batter AND g.day <= d.day
    GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY mlb_season, batter, day ORDER BY game_date DESC, game_id DESC) AS place
    FROM known
),
sums AS (
    SELECT mlb_season, batter, day, count(*) AS n, max(game_id) FILTER (place = 1) AS game_id,
           sum(hits) AS hits, sum(hits) FILTER (place <= 10) AS last_hits,
           sum(strikeouts) AS strikeouts, sum(strikeouts) FILTER (place <= 10) AS last_strikeouts
    FROM placed
    GROUP BY ALL
),
states AS (
    SELECT 'hits' AS metric, mlb_season, batter, day, game_id,
           n >= 10 AND last_hits * n * 100 < 85 * 10 * hits AS slump
    FROM sums
    UNION ALL
    SELECT 'strikeouts', mlb_season, batter, day, game_id,
           n >= 10 AND last_strikeouts * n * 100 > 115 * 10 * strikeouts
    FROM sums
),
changes AS (
    SELECT *, lag(slump, 1, false) OVER (PARTITION BY metric, mlb_season, batter ORDER BY day) AS before
    FROM states
)
SELECT metric, mlb_season, batter, day AS alert_date, game_id,
       CASE WHEN slump THEN 'raised' ELSE 'cleared' END AS status
FROM changes
WHERE slump <> before
