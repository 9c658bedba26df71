"""Jobs that write data: loads, backfills, restarts and corrections."""
