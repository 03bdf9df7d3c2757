SELECT row_number() OVER (ORDER BY n_lines DESC, last_word)::INT AS place, *
FROM (
    SELECT regexp_extract_all(log_line, '[^ \t]+')[-1] AS last_word, count(*) AS n_lines,
        count(DISTINCT league_id) AS leagues
    FROM log_lines
    WHERE log_line LIKE '%game % failed%'
    GROUP BY ALL
)
QUALIFY place <= 10
