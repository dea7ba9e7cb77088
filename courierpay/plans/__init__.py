"""Plans: the warehouse's jobs and reports, each one lazy DataFrame plan."""
