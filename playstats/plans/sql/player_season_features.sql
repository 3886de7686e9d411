-- player_season_features: what the query returns, stated in DuckDB SQL.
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
h_running AS (
    SELECT mlb_season, batter, game_date, game_id, hits,
           row_number() OVER w AS pos,
           sum(hits) OVER w / row_number() OVER w AS hits_STDT
    FROM games
    WINDOW w AS (PARTITION BY mlb_season, batter ORDER BY game_date, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
h_thresholds AS (
    SELECT *, quantile_cont(hits_STDT, 0.15) OVER (PARTITION BY mlb_season, batter) AS hits_STDT_15pctl
    FROM h_running
),
h_flagged AS (
    SELECT *, CASE WHEN hits_STDT <= hits_STDT_15pctl THEN 1 ELSE 0 END AS in_hits_slump
    FROM h_thresholds
),
h_starts AS (
    SELECT *, CASE WHEN in_hits_slump = 1
                    AND coalesce(lag(in_hits_slump) OVER (PARTITION BY mlb_season, batter ORDER BY game_date, game_id), 0) = 0
                   THEN pos END AS start_pos
    FROM h_flagged
),
hits_detail AS (
SELECT mlb_season, batter, game_date, game_id, hits, hits_STDT, hits_STDT_15pctl,
       in_hits_slump, CAST(pos AS BIGINT) AS increment_index,
       CAST(CASE WHEN in_hits_slump = 1
                 THEN max(start_pos) OVER (PARTITION BY mlb_season, batter ORDER BY game_date, game_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            END AS BIGINT) AS hits_slump_id
FROM h_starts
),
s_running AS (
    SELECT mlb_season, batter, game_date, game_id, strikeouts,
           row_number() OVER w AS pos,
           sum(strikeouts) OVER w / row_number() OVER w AS strikeouts_STDT
    FROM games
    WINDOW w AS (PARTITION BY mlb_season, batter ORDER BY game_date, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
s_thresholds AS (
    SELECT *, quantile_cont(strikeouts_STDT, 0.85) OVER (PARTITION BY mlb_season, batter) AS strikeouts_STDT_85pctl
    FROM s_running
),
s_flagged AS (
    SELECT *, CASE WHEN strikeouts_STDT >= strikeouts_STDT_85pctl THEN 1 ELSE 0 END AS in_strikeouts_slump
    FROM s_thresholds
),
s_starts AS (
    SELECT *, CASE WHEN in_strikeouts_slump = 1
                    AND coalesce(lag(in_strikeouts_slump) OVER (PARTITION BY mlb_season, batter ORDER BY game_date, game_id), 0) = 0
                   THEN pos END AS start_pos
    FROM s_flagged
),
so_detail AS (
SELECT mlb_season, batter, game_date, game_id, strikeouts, strikeouts_STDT, strikeouts_STDT_85pctl,
       in_strikeouts_slump, CAST(pos AS BIGINT) AS increment_index,
       CAST(CASE WHEN in_strikeouts_slump = 1
                 THEN max(start_pos) OVER (PARTITION BY mlb_season, batter ORDER BY game_date, game_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            END AS BIGINT) AS strikeouts_slump_id
FROM s_starts
),
keys AS (SELECT DISTINCT mlb_season, batter FROM games),
hits_summary AS (
    SELECT mlb_season, batter,
           CAST(count(DISTINCT hits_slump_id) AS BIGINT) AS hits_slump_count,
           CAST(count(hits_slump_id) AS BIGINT) AS hits_slump_days
    FROM hits_detail GROUP BY mlb_season, batter
),
so_summary AS (
    SELECT mlb_season, batter,
           CAST(count(DISTINCT strikeouts_slump_id) AS BIGINT) AS strikeouts_slump_count,
           CAST(count(strikeouts_slump_id) AS BIGINT) AS strikeouts_slump_days
    FROM so_detail GROUP BY mlb_season, batter
),
features AS (
    SELECT k.mlb_season, k.batter,
           h.hits_slump_count, h.hits_slump_days,
           CASE WHEN h.hits_slump_count > 0 THEN h.hits_slump_days / h.hits_slump_count END
             AS hits_slump_avg_len,
           s.strikeouts_slump_count, s.strikeouts_slump_days,
           CASE WHEN s.strikeouts_slump_count > 0
                THEN s.strikeouts_slump_days / s.strikeouts_slump_count END
             AS strikeouts_slump_avg_len
    FROM keys k
    LEFT JOIN hits_summary h USING (mlb_season, batter)
    LEFT JOIN so_summary s USING (mlb_season, batter)
),
season_totals AS (
    SELECT mlb_season, batter, CAST(sum(hits) AS BIGINT) AS hits,
           CAST(sum(strikeouts) AS BIGINT) AS strikeouts
    FROM games GROUP BY mlb_season, batter
),
player_features AS (
    SELECT t.mlb_season, t.batter, t.hits, t.strikeouts,
           f.hits_slump_count, f.hits_slump_days, f.hits_slump_avg_len,
           f.strikeouts_slump_count, f.strikeouts_slump_days, f.strikeouts_slump_avg_len
    FROM season_totals t LEFT JOIN features f USING (mlb_season, batter)
)
SELECT * FROM player_features
