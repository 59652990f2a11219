"""Jobs read inputs, run operators and store the results. Each can be rerun after a failure."""
