"""Column expressions shared by the jobs: value rules, vocabularies, calendar buckets."""
