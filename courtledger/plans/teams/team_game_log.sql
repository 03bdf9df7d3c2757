SELECT *, w / nullif(w + l, 0) AS w_pct
FROM (
    SELECT team_id, game_id, season, row_number() OVER so_far::INT AS game_no, game_date, matchup,
        wl, pts, count(*) FILTER (wl = 'W') OVER so_far AS w,
        count(*) FILTER (wl = 'L') OVER so_far AS l
    FROM regular_lines
    WINDOW so_far AS (PARTITION BY team_id, season ORDER BY game_date, game_id)
)
