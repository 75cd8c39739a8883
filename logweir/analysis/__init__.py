"""Reports over raw lines, topic deliveries and the log table. Each takes and returns DataFrames."""
