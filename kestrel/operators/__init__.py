"""DataFrame-to-DataFrame operators. None of them collects a table."""
