"""Readers and writers: stored tables, raw CSV extracts, wage responses, exports."""
