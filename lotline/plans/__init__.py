"""Compositions of the operators: the listing flow, the published warehouse,
the review round trip, incremental merges and one job per report."""
