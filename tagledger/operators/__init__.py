"""DataFrame-to-DataFrame operators of the load and the reports."""
