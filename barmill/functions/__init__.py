"""Column expressions and window frames shared by all jobs. Nothing here starts a job."""
