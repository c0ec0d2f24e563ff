"""The bronze layer: all source rows, unmodified, with lineage columns."""
