"""DataFrame-to-DataFrame operators of the sync, grouped by concern."""
