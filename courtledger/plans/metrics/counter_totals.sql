SELECT worker, metric, label_text, sum(if(accepted, amount, 0)) AS total,
    count(*) FILTER (accepted) AS increments, count(*) FILTER (NOT accepted) AS rejected
FROM reported
WHERE kind = 'inc'
GROUP BY ALL
