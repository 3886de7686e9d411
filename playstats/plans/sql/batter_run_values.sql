WITH last AS (
    SELECT *, rank() OVER (PARTITION BY game_id, event_number ORDER BY loaded_at DESC) AS age FROM play_events
), contents AS (
    SELECT DISTINCT * EXCLUDE (file_year, loaded_at, age) FROM last WHERE age = 1
), plays AS (
    SELECT *, CAST(substring(game_id, 4, 4) AS INT) AS mlb_season FROM contents
    QUALIFY count(*) OVER (PARTITION BY game_id, event_number) = 1
), runs AS (
    SELECT *, (outs, first_runner IS NOT NULL, second_runner IS NOT NULL, third_runner IS NOT NULL) AS state,
           coalesce(CASE WHEN batting_team = 0 THEN lead(vis_score) OVER game - vis_score
                         ELSE lead(home_score) OVER game - home_score END, rbi_on_play) AS runs
    FROM plays WINDOW game AS (PARTITION BY game_id ORDER BY event_number)
), halves AS (
    SELECT *, lead(state) OVER half AS next_state,
           sum(runs) OVER (PARTITION BY game_id, inning, batting_team ORDER BY event_number
                           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS to_come
    FROM runs WINDOW half AS (PARTITION BY game_id, inning, batting_team ORDER BY event_number)
), expected AS (
    SELECT mlb_season, state, avg(to_come) AS runs FROM halves GROUP BY ALL
)
SELECT h.mlb_season, h.batter, count(*) AS plays, sum(h.runs + coalesce(a.runs, 0) - b.runs) AS run_value
FROM halves h
JOIN expected b ON b.mlb_season = h.mlb_season AND b.state = h.state
LEFT JOIN expected a ON a.mlb_season = h.mlb_season AND a.state = h.next_state
WHERE h.batter IS NOT NULL
GROUP BY h.mlb_season, h.batter
