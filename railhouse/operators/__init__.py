"""Building blocks that know nothing about trains."""
