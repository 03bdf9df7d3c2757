WITH
box_lines AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(min_played, '\d{1,3}:\d\d')
            THEN 60 * split_part(min_played, ':', 1)::INT + split_part(min_played, ':', 2)::INT
        END AS seconds,
        coalesce(start_position <> '', false) AS started
    FROM box_scores
),
played AS (
    SELECT game_id, season, team_id, player_id, seconds, started,
        coalesce(COLUMNS('^(f[gt]3?[ma]|[od]?reb|ast|stl|blk|tov|pf|pts|plus_minus)$'), 0)::BIGINT
            AS '\0'
    FROM box_lines
    WHERE seconds IS NOT NULL
),
regular_played AS (SELECT * FROM played WHERE game_id LIKE '002%'),
club_lines AS (
    SELECT DISTINCT *,
        CASE WHEN contains(matchup, ' vs. ') THEN 'Home' WHEN contains(matchup, ' @ ') THEN 'Road'
        END AS location
    FROM team_games
),
regular_lines AS (SELECT * FROM club_lines WHERE game_id LIKE '002%'),
paired AS (
    SELECT own.*, other AS opp
    FROM club_lines own
    JOIN club_lines other ON own.game_id = other.game_id AND own.team_id <> other.team_id
    WHERE own.game_id IN (SELECT game_id FROM club_lines GROUP BY game_id HAVING count(*) = 2)
),
regular_paired AS (SELECT * FROM paired WHERE game_id LIKE '002%'),
roster AS (SELECT DISTINCT * FROM players),
tracked AS (SELECT DISTINCT * FROM player_tracking),
read_plays AS (
    SELECT DISTINCT *, eventmsgtype AS kind, player1_team_id AS team_id,
        concat_ws('|', homedescription, visitordescription) AS told,
        CASE WHEN kind = 1 THEN if(contains(told, '3PT'), 3, 2)
            WHEN kind = 3 THEN if(contains(told, 'MISS'), 0, 1) ELSE 0 END AS points,
        CASE WHEN regexp_full_match(pctimestring, '\d{1,3}:\d\d')
            THEN 60 * split_part(pctimestring, ':', 1)::INT + split_part(pctimestring, ':', 2)::INT
        END AS clock,
        CASE WHEN period_no > 4 THEN 2880 + 300 * (period_no::BIGINT - 4)
            WHEN period_no > 0 THEN 720 * period_no END - clock AS elapsed,
        CASE WHEN scoremargin = 'TIE' THEN 0
            WHEN regexp_full_match(scoremargin, '-?\d{1,4}') THEN scoremargin::INT END AS margin
    FROM play_by_play
),
plays AS (
    SELECT *,
        coalesce(last_value(margin IGNORE NULLS) OVER (
            PARTITION BY game_id ORDER BY eventnum ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) AS margin_before
    FROM read_plays
),
clutch_plays AS (
    SELECT * FROM plays WHERE period_no >= 4 AND clock <= 300 AND abs(margin_before) <= 5
),
court_moves AS (
    SELECT game_id, team_id, player_id, -9999999999 AS eventnum, true AS enters
    FROM box_lines WHERE started
    UNION
    SELECT game_id, team_id, named, eventnum, named IS NOT DISTINCT FROM player2_id
    FROM (SELECT *, unnest([player1_id, player2_id]) AS named FROM read_plays WHERE kind = 8)
    WHERE named IS NOT NULL AND team_id IS NOT NULL
),
on_court AS (
    SELECT p.game_id, p.eventnum, m.team_id, m.player_id
    FROM read_plays p JOIN court_moves m ON p.game_id = m.game_id AND m.eventnum <= p.eventnum
    GROUP BY ALL
    HAVING arg_max(m.enters, m.eventnum)
),
spelled_units AS (
    SELECT DISTINCT *,
        list_sort(list_distinct([
            piece::BIGINT FOR piece IN string_split(group_id, '-')
            IF regexp_full_match(piece, '\d{1,18}')
        ])) AS members
    FROM lineups
),
full_units AS (
    SELECT * REPLACE (if(isfinite(min_played), min_played, 0) AS min_played),
        '-' || array_to_string(members, '-') || '-' AS unit_id
    FROM spelled_units
    WHERE len(members) = 5
),
log_lines AS (
    SELECT DISTINCT *,
        regexp_extract(
            log_line,
            '(?s)^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) '
                || '(DEBUG|INFO|WARNING|ERROR|CRITICAL) corr=([^ ]+) ([^ ]+) (.*)$',
            ['time', 'level', 'run', 'logger', 'message']
        ) AS field,
        CASE WHEN field['time'] >= '0001' THEN try_cast(field['time'] || 'Z' AS TIMESTAMPTZ) END
            AS logged_at
    FROM run_logs
),
log_records AS (
    SELECT log_id, line_no, league_id, log_line, logged_at, field.level,
        nullif(field.run, '-') AS run_id, field.logger, field.message
    FROM log_lines
    WHERE logged_at IS NOT NULL
),
reported AS (
    SELECT DISTINCT * EXCLUDE (labels),
        [
            {
                'name': pair.label_name,
                'value': pair.label_value,
                'text': pair.label_name || '="' || replace(replace(replace(
                    pair.label_value, '\', '\\'), '"', '\"'), chr(10), '\n') || '"'
            }
            FOR pair IN list_sort(list_distinct(coalesce(labels, [])))
            IF pair.label_name IS NOT NULL AND pair.label_value IS NOT NULL
        ] AS pairs,
        if(len(pairs) = 0, '', '{' || array_to_string([pair.text FOR pair IN pairs], ',') || '}')
            AS label_text,
        coalesce(
            regexp_full_match(metric, '[A-Za-z_][A-Za-z0-9_:]*') AND isfinite(amount)
                AND (kind = 'observe' OR kind = 'inc' AND amount >= 0),
            false
        ) AS accepted
    FROM metric_events
),
risen AS (
    SELECT * EXCLUDE (earlier),
        CASE WHEN earlier IS NULL THEN 0 WHEN reading < earlier THEN reading
            ELSE reading - earlier END AS rise
    FROM (
        SELECT *, lag(reading) OVER (
            PARTITION BY worker, metric, endpoint, reason, job, artifact, outcome
            ORDER BY scraped_at
        ) AS earlier
        FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(reading))
    )
)
