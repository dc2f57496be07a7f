-- Final option fact of the streaming job.
{{fact_options}}
