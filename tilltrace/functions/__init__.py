"""Column expressions shared by every job: time, strict JSON, metric labels and record predicates."""
