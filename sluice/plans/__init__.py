"""Complete jobs: query functions of (spark, base), file-writing entry points and their SQL statements."""
