"""Screening free-text profiles with language models and rules, and scoring the screens
against human labels, as Spark jobs."""
