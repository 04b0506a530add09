"""End-to-end jobs that read from a ``Warehouse`` and produce results."""
