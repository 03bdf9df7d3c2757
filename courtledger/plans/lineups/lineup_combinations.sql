WITH subsets AS (
    SELECT *, [members[i + 1] FOR i IN range(5) IF (mask >> i) & 1 = 1] AS chosen
    FROM full_units, range(32) masks (mask)
    WHERE bit_count(mask) >= 2
)
SELECT season, team_id, '-' || array_to_string(chosen, '-') || '-' AS group_id,
    len(chosen)::INT AS group_quantity, count(*) AS n_units, sum(min_played) AS min_played,
    coalesce(sum(pts), 0)::BIGINT AS pts, coalesce(sum(reb), 0)::BIGINT AS reb,
    coalesce(sum(ast), 0)::BIGINT AS ast, coalesce(sum(plus_minus), 0)::BIGINT AS plus_minus,
    coalesce(sum(fgm), 0) / nullif(sum(fga), 0) AS fg_pct
FROM subsets
GROUP BY season, team_id, chosen
