"""Column expressions shared by every leaderboard job."""
