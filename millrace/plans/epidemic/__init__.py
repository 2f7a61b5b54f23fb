"""Jobs that process daily epidemic reports."""
