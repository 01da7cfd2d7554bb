"""Jobs that process the login log: counts, totals and user activity."""
