"""The daily workflow, which spans housing and events."""
