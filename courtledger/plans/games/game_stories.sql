WITH leaders AS (
    SELECT game_id,
        first(b ORDER BY pts DESC, player_id) FILTER (pts IS NOT NULL) AS scorer,
        first(b ORDER BY reb DESC, player_id) FILTER (reb IS NOT NULL) AS rebounder,
        first(b ORDER BY ast DESC, player_id) FILTER (ast IS NOT NULL) AS passer
    FROM box_lines b WHERE seconds IS NOT NULL GROUP BY game_id
)
SELECT game_id, game_date, team_id AS winner_id, pts AS winner_pts, opp.team_id AS loser_id,
    opp.pts AS loser_pts, scorer.player_id AS scorer_id,
    trim(scorer.player_name, ' ') AS scorer_name, scorer.pts AS scorer_pts,
    rebounder.player_id AS rebounder_id, rebounder.reb AS rebounder_reb,
    passer.player_id AS passer_id, passer.ast AS passer_ast
FROM paired LEFT JOIN leaders USING (game_id)
WHERE wl = 'W' AND opp.wl = 'L'
