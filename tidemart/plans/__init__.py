"""Plans: the warehouse's jobs, from tables on storage to published results."""
