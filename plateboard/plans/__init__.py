"""End-to-end batch jobs.  Each job takes the session and the folder that
holds its input tables, and returns a DataFrame."""
