WITH clubs AS (
    SELECT game_id, team_id, sum(seconds) / 60 AS min_played,
        sum(COLUMNS('^(f[gt]3?[ma]|[od]?reb|ast|stl|blk|tov|pf|pts)$'))::BIGINT AS '\0'
    FROM played
    GROUP BY game_id, team_id
),
estimated AS (
    SELECT *, nullif(greatest(fga - oreb + tov + 0.44 * fta, 0), 0)::DOUBLE AS possessions
    FROM clubs
)
SELECT * EXCLUDE (possessions),
    fgm / nullif(fga, 0) AS fg_pct, fg3m / nullif(fg3a, 0) AS fg3_pct,
    ftm / nullif(fta, 0) AS ft_pct, (fgm + 0.5 * fg3m) / nullif(fga, 0) AS efg_pct,
    pts / nullif(2 * (fga + 0.44 * fta), 0) AS ts_pct,
    240 * possessions / nullif(min_played, 0) AS pace,
    100 * pts / possessions AS off_rating,
    100 * (
        SELECT if(count(*) = 1, max(other.pts), NULL) FROM clubs other
        WHERE other.game_id = own.game_id AND other.team_id <> own.team_id
    ) / possessions AS def_rating
FROM estimated own
