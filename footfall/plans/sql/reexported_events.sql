WITH event_export AS (FROM event_reexport) FROM $delivered_events
