"""DataFrame-to-DataFrame operators: preparation, statistics, audits and quality checks."""
