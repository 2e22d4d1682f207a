"""Jobs: each takes (spark, folder) where the folder holds the landed pages
(``api_responses``) and the stored catalog tables, and returns a DataFrame."""

from datetime import datetime, timezone

# The load time used when a job is run without one: a fixed instant keeps
# the jobs' results reproducible.
DEFAULT_NOW = datetime(2026, 8, 1, 0, 0, 0, tzinfo=timezone.utc)
