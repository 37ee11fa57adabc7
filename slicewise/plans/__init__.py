"""Jobs that write tables, and reports ready to run against a data folder."""
