-- Final gated product fact of the streaming job.
{{fact_products}}
