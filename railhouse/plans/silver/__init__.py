"""The silver layer: typed rows enriched with a delay, an event key and an hour."""
