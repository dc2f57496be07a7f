-- Share of AR / RP review rows per rating type, repeats counted.
SELECT rating_type, CAST(COUNT(*) AS BIGINT) AS n_rows,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER () AS share
FROM reviews
WHERE country = 'AR' AND app = 'RP'
GROUP BY rating_type
