"""Column expressions shared by the jobs: text cleaning, status predicates,
exact rounding, blank-aware arithmetic, calendar keys and delivery buckets."""
