"""Column expressions: timestamps, headline text, calendar periods and sentiment."""
