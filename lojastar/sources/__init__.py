"""Reading raw feeds and loading them into day-partitioned raw tables."""
