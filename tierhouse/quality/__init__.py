"""Data quality checks, the default suite that runs after every build, and business rules."""
