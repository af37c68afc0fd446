"""Jobs that write: landing backfilled feeds, the clean store and its merges, exports."""
