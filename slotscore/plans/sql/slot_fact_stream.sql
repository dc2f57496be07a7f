-- Final slot fact of the streaming job: the slot fact over all rows.
{{fact_slot}}
