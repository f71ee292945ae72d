"""Table operators: deduplication, ordering, statistics, joins, profiling and KPIs."""
