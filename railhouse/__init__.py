"""A lakehouse for railway timetable feeds, built from Spark DataFrame jobs."""

__version__ = "0.1.0"
