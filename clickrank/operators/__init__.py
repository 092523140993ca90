"""General DataFrame operators: parsing, sliding windows, ranking, reports, joins and graphs."""
