"""Business logic that transforms landed tables into reports, audits and estimates."""
