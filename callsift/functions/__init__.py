"""Column expressions for text, links, dates and querying parsed pages. None requires a shuffle or a Python UDF."""
