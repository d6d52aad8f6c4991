SELECT label, count(*) AS plots, count(*) / sum(count(*)) OVER () AS prior
FROM plots
WHERE label IS NOT NULL
GROUP BY label
