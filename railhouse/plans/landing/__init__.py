"""Convert saved JSON responses and the station register into landing files for loading."""
