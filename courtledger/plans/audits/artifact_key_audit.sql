WITH all_rows (artifact, season, row_key, game_id, player_id, team_id) AS (
    SELECT 'team_games', season, [game_id, team_id::TEXT], game_id, NULL, team_id FROM team_games
    UNION ALL
    SELECT 'box_scores', season, [game_id, player_id::TEXT], game_id, player_id, team_id
    FROM box_scores
    UNION ALL
    SELECT 'play_by_play', season, [game_id, eventnum::TEXT], game_id, player1_id, player1_team_id
    FROM play_by_play
    UNION ALL
    SELECT 'players', season, [player_id::TEXT, team_id::TEXT], NULL, player_id, team_id
    FROM players
    UNION ALL
    SELECT 'player_tracking', season, [player_id::TEXT, team_id::TEXT, pt_measure_type], NULL,
        player_id, team_id
    FROM player_tracking
    UNION ALL
    SELECT 'lineups', season, [group_id, team_id::TEXT], NULL, NULL, team_id FROM lineups
),
judged AS (
    SELECT *, count(*) OVER (PARTITION BY artifact, season, row_key) AS copies,
        game_id NOT IN (SELECT game_id FROM team_games) AND game_id IS NOT NULL AS no_game,
        team_id NOT IN (SELECT team_id FROM teams) AND team_id IS NOT NULL AS no_team,
        player_id IS NOT NULL AND NOT EXISTS (
            FROM players p WHERE p.player_id = r.player_id AND p.season = r.season
        ) AS no_player
    FROM all_rows r
)
SELECT artifact, season, count(*) AS n_rows, count(DISTINCT row_key) AS n_keys,
    count(DISTINCT row_key) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (no_game) AS unknown_game, count(*) FILTER (no_player) AS unknown_player,
    count(*) FILTER (no_team) AS unknown_team
FROM judged
GROUP BY ALL
