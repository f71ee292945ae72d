"""Table pipelines: compositions of operators for the medallion and audited profiles."""
