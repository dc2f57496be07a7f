-- One summary row per fact of a history run for AR/RP.
{{run_summary}}
