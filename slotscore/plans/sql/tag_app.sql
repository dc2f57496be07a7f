SELECT *, 'RP' AS app FROM {{score_total}}
