"""Parse individual tables from all reports in a data directory without running a load."""
