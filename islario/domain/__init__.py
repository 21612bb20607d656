"""Domain definitions for the source data: labels, file layouts and the cleaned views that jobs build on."""
