WITH names AS (
    SELECT code, arg_max(coalesce(event, ''), line_no) AS event FROM event_glossary GROUP BY code
), sequences AS (
    SELECT CAST(substring(game_id, 4, 4) AS INT) AS mlb_season, pitch_sequence AS text, count(*) AS plays,
           count(*) FILTER (n.event = 'so') AS strikeouts
    FROM play_events LEFT JOIN names n ON n.code = event_type
    WHERE pitch_sequence != '' GROUP BY ALL
), starts AS (
    SELECT *, unnest(range(1, length(text))) AS first FROM sequences
), pieces AS (
    SELECT *, unnest(range(2, length(text) - first + 2)) AS size FROM starts
), patterns AS (
    SELECT DISTINCT mlb_season, text, plays, strikeouts, substring(text, first, size) AS pattern FROM pieces
), totals AS (
    SELECT mlb_season, sum(plays) AS plays, sum(strikeouts) AS strikeouts FROM sequences GROUP BY ALL
)
SELECT p.mlb_season, p.pattern, CAST(sum(p.plays) AS BIGINT) AS plays, CAST(sum(p.strikeouts) AS BIGINT) AS strikeouts,
       sum(p.strikeouts) / sum(p.plays) AS strikeout_rate,
       CASE WHEN any_value(t.strikeouts) > 0
            THEN (sum(p.strikeouts) / sum(p.plays)) / (any_value(t.strikeouts) / any_value(t.plays)) END AS lift
FROM patterns p JOIN totals t ON t.mlb_season = p.mlb_season
GROUP BY p.mlb_season, p.pattern
HAVING 100 * sum(p.plays) >= any_value(t.plays)
