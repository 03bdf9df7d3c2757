WITH games AS (
    SELECT b.season, b.player_id, b.seconds, b.started,
        count(b.seconds) OVER (PARTITION BY b.season, b.player_id ORDER BY c.game_date, game_id)
            AS spell
    FROM box_lines b JOIN regular_lines c USING (game_id, team_id)
),
spells AS (
    SELECT season, player_id, count(*) AS n, count(seconds) AS played,
        count(seconds) FILTER (started) AS started
    FROM games
    GROUP BY season, player_id, spell
)
SELECT season, player_id, sum(n)::BIGINT AS listed, sum(played)::BIGINT AS gp,
    sum(started)::BIGINT AS starts, sum(played) / sum(n) AS availability,
    max(n - played) AS longest_absence
FROM spells
GROUP BY season, player_id
