"""Where data comes from and goes to: the lake, a SQL database, and the profile store."""
