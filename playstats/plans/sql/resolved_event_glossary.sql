-- resolved_event_glossary: what the query returns, stated in DuckDB SQL.
WITH glossary AS (
    -- one name per code: the event on the code's last glossary line, as written
    SELECT code, event
    FROM (SELECT code, event,
                 row_number() OVER (PARTITION BY code ORDER BY line_no DESC) AS rn
          FROM event_glossary
          WHERE code IS NOT NULL)
    WHERE rn = 1
)
SELECT code, event FROM glossary
