"""Farm control jobs that generate commands, budgets, set points and schedules."""
