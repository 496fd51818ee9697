SELECT event_date AS "Date", event_name AS "Event", event_type AS "Type" FROM market_events
