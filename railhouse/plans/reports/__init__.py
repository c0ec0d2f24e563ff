"""Reports on punctuality, runs, sections and stations."""
