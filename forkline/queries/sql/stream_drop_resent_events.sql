SELECT DISTINCT payload, kind, event_time FROM topic_events
