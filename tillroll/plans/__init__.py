"""Jobs that run operators and write the results: batch runs, merges, releases and serving."""
