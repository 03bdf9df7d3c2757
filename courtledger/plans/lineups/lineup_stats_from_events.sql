WITH starters AS (
    SELECT game_id, NULL AS eventnum, team_id, player_id FROM box_lines WHERE started
),
units AS (
    SELECT game_id, eventnum, team_id,
        '-' || string_agg(player_id, '-' ORDER BY player_id) || '-' AS group_id
    FROM (FROM on_court UNION ALL FROM starters) SEMI JOIN starters USING (game_id, team_id)
    GROUP BY ALL
    HAVING count(*) = 5
),
timed AS (
    SELECT *, max(eventnum) OVER earlier AS previous_eventnum,
        coalesce(elapsed - greatest(coalesce(max(elapsed) OVER earlier, 0), 0), 0) AS advance
    FROM plays
    WHERE game_id LIKE '002%'
    WINDOW earlier AS (
        PARTITION BY game_id ORDER BY eventnum ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
seen AS (
    SELECT e.* EXCLUDE (team_id), u.team_id, group_id, e.team_id = u.team_id AS own
    FROM timed e
    JOIN units u ON u.game_id = e.game_id AND u.eventnum IS NOT DISTINCT FROM e.previous_eventnum
),
chosen AS (
    SELECT 'second_half_vs_east' AS filter_name, seen.*
    FROM seen JOIN paired USING (game_id, team_id) JOIN teams ON teams.team_id = opp.team_id
    WHERE conference = 'East' AND period_no IN (3, 4)
    UNION ALL
    SELECT 'road_clutch_behind', seen.*
    FROM seen JOIN club_lines USING (game_id, team_id)
    WHERE location = 'Road' AND period_no >= 4 AND clock <= 300 AND margin_before BETWEEN 0 AND 5
)
SELECT filter_name, season, team_id, group_id, count(DISTINCT game_id) AS gp,
    sum(greatest(advance, 0)) / 60 / gp AS min_played,
    sum(CASE WHEN own THEN points WHEN NOT own THEN -points ELSE 0 END) / gp AS plus_minus,
    sum(if(own, points, 0)) / gp AS pts,
    count(*) FILTER (own AND kind = 1) / gp AS fgm,
    count(*) FILTER (own AND kind IN (1, 2)) / gp AS fga,
    count(*) FILTER (own AND kind = 3) / gp AS fta,
    count(player1_id) FILTER (own AND kind = 4) / gp AS reb,
    count(player2_id) FILTER (own AND kind = 1) / gp AS ast,
    count(*) FILTER (own AND kind = 5) / gp AS tov
FROM chosen
GROUP BY filter_name, season, team_id, group_id
