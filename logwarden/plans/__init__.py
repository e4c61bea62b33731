"""Jobs: operators composed over stored tables, with their reads and writes."""
