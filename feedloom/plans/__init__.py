"""Batch jobs that compose operators and update a store through atomic commits."""
