"""Column expressions for parsing, text keys and metrics, plus array utilities used for matching within tasks."""
