-- Slot fact, country AR, app RP, all history.
SELECT * FROM {{tag_app}}
