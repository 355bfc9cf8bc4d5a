"""Incremental (Structured Streaming) forms of the flow table and the trace profile."""
