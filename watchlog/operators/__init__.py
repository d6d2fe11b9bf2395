"""DataFrame operators: cleaning, pair language, per-pair aggregates and audits."""
