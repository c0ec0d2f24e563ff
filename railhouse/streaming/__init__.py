"""Structured Streaming jobs.

Corrections arrive weeks late and must not be dropped, so no job uses a watermark. State of one
small row per result is kept in Spark's state store. State that would be as large as the input is
kept in a partitioned table instead, and each micro-batch reads only the weeks that it touches.
All sinks are idempotent when a batch is replayed.
"""
