"""Column-level helpers: calendar parts, integer-text validation, formatting."""
