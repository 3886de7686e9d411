-- batter_career_spans: what the query returns, stated in DuckDB SQL.
WITH glossary AS (
    -- one name per code: the event on the code's last glossary line, as written
    SELECT code, event
    FROM (SELECT code, event,
                 row_number() OVER (PARTITION BY code ORDER BY line_no DESC) AS rn
          FROM event_glossary
          WHERE code IS NOT NULL)
    WHERE rn = 1
),
dated AS (
    SELECT e.*, CAST(try_strptime(substr(e.game_id, 4, 8), '%Y%m%d') AS DATE) AS game_date
    FROM play_events e
),
plays AS (
    SELECT d.game_id, d.game_date, d.event_number, d.batter, d.pitcher, d.pitch_sequence,
           d.pitcher_hand,
           CASE WHEN d.hit_value > 0 THEN 1 ELSE 0 END AS hit_flag,
           CASE WHEN g.event = 'so' THEN 1 ELSE 0 END AS strikeout_flag,
           d.batted_ball_type, d.fielded_by, d.hit_location, d.event_type,
           g.event AS event_descr,
           d.hit_value, d.event_text, d.inning, d.batting_team, d.outs, d.balls, d.strikes,
           d.vis_score, d.home_score, d.first_runner, d.second_runner, d.third_runner,
           d.rbi_on_play, d.file_year, d.loaded_at,
           CAST(year(d.game_date) AS INTEGER) AS mlb_season,
           CASE d.hit_value WHEN 1 THEN 'single' WHEN 2 THEN 'double'
                            WHEN 3 THEN 'triple' WHEN 4 THEN 'home_run' END AS hit_type
    FROM dated d LEFT JOIN glossary g ON d.event_type = g.code
)
SELECT batter, min(mlb_season) AS first_season, max(mlb_season) AS last_season,
       CAST(count(DISTINCT mlb_season) AS BIGINT) AS seasons_played,
       CAST(max(mlb_season) - min(mlb_season) + 1 - count(DISTINCT mlb_season) AS BIGINT) AS gap_years
FROM plays
WHERE batter IS NOT NULL
GROUP BY batter
