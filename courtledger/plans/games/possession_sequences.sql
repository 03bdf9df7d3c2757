WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY game_id ORDER BY eventnum)
            - row_number() OVER (PARTITION BY game_id, team_id, period_no ORDER BY eventnum) AS run
    FROM read_plays
    WHERE kind IN (1, 2, 3, 5) AND team_id IS NOT NULL
),
possessions AS (
    SELECT game_id, team_id, period_no, min(eventnum) AS first_eventnum,
        max(eventnum) AS last_eventnum, count(*) AS n_events, sum(points)::BIGINT AS points,
        string_agg(kind, '-' ORDER BY eventnum) AS event_path,
        last(clock ORDER BY eventnum) AS end_clock
    FROM runs GROUP BY game_id, team_id, period_no, run
)
SELECT game_id, row_number() OVER game::INT AS possession_no, * EXCLUDE (game_id, end_clock),
    CASE WHEN lag(period_no) OVER game = period_no AND lag(end_clock) OVER game >= end_clock
        THEN lag(end_clock) OVER game - end_clock END AS seconds
FROM possessions
WINDOW game AS (PARTITION BY game_id ORDER BY first_eventnum)
