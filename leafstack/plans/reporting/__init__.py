"""Views, dashboard feeds and nightly summaries."""
