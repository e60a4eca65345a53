"""CSS and XPath selectors, evaluated on parsed pages as Spark expressions and usable from Python and SQL."""
