"""DataFrame -> DataFrame operators: cleaning, models, analytics, quality."""
