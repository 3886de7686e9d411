-- slump_detail_hits_literal: what the query returns, stated in DuckDB SQL.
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
),
games AS (
    SELECT mlb_season, game_id, game_date, batter,
           CAST(sum(hit_flag) AS BIGINT) AS hits,
           avg(hit_flag) AS batting_avg,
           CAST(sum(strikeout_flag) AS BIGINT) AS strikeouts
    FROM plays
    WHERE batter IS NOT NULL
    GROUP BY mlb_season, game_id, game_date, batter
),
running AS (
    SELECT mlb_season, batter, game_date, game_id, hits,
           row_number() OVER w AS pos,
           sum(hits) OVER w / row_number() OVER w AS hits_STDT
    FROM games
    WINDOW w AS (ORDER BY mlb_season, batter, game_date, game_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
thresholds AS (
    SELECT *, quantile_cont(hits_STDT, 0.15) OVER (PARTITION BY mlb_season, batter) AS hits_STDT_15pctl
    FROM running
),
flagged AS (
    SELECT *, CASE WHEN hits_STDT <= hits_STDT_15pctl THEN 1 ELSE 0 END AS in_hits_slump
    FROM thresholds
),
shifted AS (
    SELECT *, lag(in_hits_slump, 1) OVER (ORDER BY pos) AS f1,
              lag(in_hits_slump, 2) OVER (ORDER BY pos) AS f2
    FROM flagged
)
SELECT mlb_season, batter, game_date, game_id, hits, hits_STDT, hits_STDT_15pctl,
       in_hits_slump, CAST(pos AS BIGINT) AS increment_index,
       CAST(CASE WHEN in_hits_slump = 1 AND f1 = 0 THEN pos
                 WHEN in_hits_slump = 1 AND f1 = 1 AND f2 = 0 THEN pos - 1 END AS BIGINT)
         AS hits_slump_id
FROM shifted
