WITH units AS (
    SELECT game_id, eventnum, team_id, season,
        concat('-', string_agg(player_id || '-', '' ORDER BY player_id)) AS group_id,
        count(player_id)::INT AS n_players
    FROM (SELECT game_id, eventnum, season FROM read_plays)
    JOIN (SELECT DISTINCT game_id, team_id FROM box_lines WHERE started) USING (game_id)
    LEFT JOIN on_court USING (game_id, eventnum, team_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (season),
    EXISTS (
        FROM full_units f
        WHERE f.season = u.season AND f.team_id = u.team_id AND f.unit_id = u.group_id
    ) AS in_lineups
FROM units u
