"""DataFrame-to-DataFrame operators of the listing flow and its reports."""
