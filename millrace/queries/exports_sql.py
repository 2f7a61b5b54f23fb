"""DuckDB SQL that defines the expected results of reading the exports back."""

from millrace.queries.epidemic_sql import DATED_REPORTS

EXPORTED_LOOKUPS = "SELECT * FROM track_lookups"

EXPORTED_REPORTS = f"SELECT * FROM {DATED_REPORTS}"
