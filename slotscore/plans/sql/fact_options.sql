-- Option fact, country AR, app RP, all history.
SELECT *, 'RP' AS app FROM {{agg_scores_by_option}}
