"""I/O for input tables, CSV exports, intermediate results and published outputs."""
