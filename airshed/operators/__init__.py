"""DataFrame-to-DataFrame operators.  None of them collects, creates a session or changes settings."""
