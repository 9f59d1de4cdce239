"""Jobs that process high-frequency probe readings stored in long format."""
