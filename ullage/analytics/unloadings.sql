SELECT * FROM (${tank_event_report}) WHERE event_type = 'Unloading'
