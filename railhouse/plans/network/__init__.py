"""Graph analysis of the rail network, derived from train movements."""
