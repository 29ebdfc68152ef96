"""DataFrame operators of the league jobs."""
