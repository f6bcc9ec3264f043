"""Column expressions for comments, tags, dates, numbers and ratings. None of them starts a job."""
