"""Production batch jobs and the record builders they share with the streaming jobs."""
