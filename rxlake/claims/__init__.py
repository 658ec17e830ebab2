"""Claims business logic: type casting, validation, quality checks, profiles, updates and labels."""
