"""Reports and cleaning steps: functions from input DataFrames to a result DataFrame."""
