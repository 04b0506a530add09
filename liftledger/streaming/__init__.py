"""Tables updated incrementally by Structured Streaming as orders and snapshots arrive."""
