"""Plans: the warehouse model, the stored pipeline, analytics, marts and audits."""
