{{sink_refresh_from_date}}
