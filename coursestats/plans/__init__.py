"""The jobs' logical plans: reports, analytics, load pipelines, graphs and models."""
