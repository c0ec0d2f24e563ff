SELECT * FROM train_events
