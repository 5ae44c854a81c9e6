"""DataFrame operators shared by the jobs, reports and models."""
