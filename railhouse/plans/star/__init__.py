"""The star schema: dimensions, the calendar and the fact tables."""
