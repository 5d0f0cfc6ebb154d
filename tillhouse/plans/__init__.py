"""Pipelines that orchestrate the jobs: the nightly run, backlog catch-up, setup and maintenance."""
