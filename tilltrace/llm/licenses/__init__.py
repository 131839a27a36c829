"""Detect licence notices in text by template matching. See `scan` for the entry points."""
