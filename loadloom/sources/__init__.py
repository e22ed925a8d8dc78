"""I/O for input tables, CSV files, output folders and incrementally updated tables."""
