SELECT season, player_id, count(*) AS gp, min(game_date) AS first_date,
    max(game_date) AS last_date, avg(pts) AS pts, avg(reb) AS reb, avg(ast) AS ast,
    sum(fgm) / nullif(sum(fga), 0) AS fg_pct, any_value(season_mean) AS season_pts
FROM (
    SELECT *, avg(pts) OVER (PARTITION BY season, player_id) AS season_mean
    FROM regular_played
    JOIN (SELECT game_id, team_id, game_date FROM club_lines) USING (game_id, team_id)
    QUALIFY row_number() OVER (
        PARTITION BY season, player_id ORDER BY game_date DESC, game_id DESC
    ) <= 5
)
GROUP BY ALL
