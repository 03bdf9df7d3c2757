WITH scored AS (
    SELECT *,
        last_value(if(regexp_full_match(score, '\d{1,4} - \d{1,4}'), score, NULL) IGNORE NULLS)
            OVER (PARTITION BY game_id ORDER BY eventnum) AS shown
    FROM read_plays
)
SELECT game_id, eventnum, row_number() OVER (PARTITION BY game_id ORDER BY eventnum)::INT AS seq,
    period_no, eventmsgtype, elapsed AS elapsed_seconds,
    concat_ws(' | ', homedescription, neutraldescription, visitordescription) AS description,
    split_part(coalesce(shown, '0 - 0'), ' - ', 1)::INT AS away_score,
    split_part(coalesce(shown, '0 - 0'), ' - ', 2)::INT AS home_score,
    (SELECT min(game_date) FROM team_games g WHERE g.game_id = scored.game_id) AS game_date
FROM scored
WHERE period_no BETWEEN 4 AND 10
