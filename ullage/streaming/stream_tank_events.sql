${tank_event_report}
