SELECT * FROM event_updates
