"""Input tables, list files and result storage formats."""
