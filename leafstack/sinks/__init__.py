"""Job sinks: output directories, restart-safe tables and small JSON reports."""
