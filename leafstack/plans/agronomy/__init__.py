"""Jobs that analyse crop growth and recipe compliance."""
